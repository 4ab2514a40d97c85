import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from duewatch.sources.schemas import BIGINT, TEXT, struct_of
from duewatch.sources.small_frames import create_literal_df
from duewatch.sources.store import (
    BatchTable,
    KeyedTable,
    AggregateTable,
    read_stored_table,
)
from duewatch.sources.workspace import materialize, get_shared_dir, resolve_work_dir
from tests.support import assert_same_rows, stop_while_writing

SCHEMA = struct_of(key=TEXT, value=BIGINT)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, pairs, SCHEMA).coalesce(1)


def test_batches_are_overwritten_or_preserved_by_label(spark, tmp_path, rows):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    assert table.read().collect() == []
    original_df = table.write(rows(("a", 1)), "monday")
    table.write(rows(("a", 2)), "monday")
    assert table.write_once(rows(("a", 3)), "monday").collect() == [("a", 2)]
    for _ in range(2):
        table.append_new(rows(("a", 4), (None, 5)), ["key"])
    assert_same_rows(table.read(), [("a", 2), (None, 5)])
    assert_same_rows(read_stored_table(spark, str(tmp_path)), table.read())
    assert original_df.collect() == [("a", 1)]
    assert spark.read.parquet(*table.superseded_folders()).collect() == [("a", 1)]


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = KeyedTable(spark, f"{tmp_path}/state", SCHEMA, ["key"])
    table.apply(rows(("a", 1), ("b", 1)), "first")
    with stop_while_writing("state"):
        table.apply(rows(("a", 2), ("c", 2)), "second")
    assert_same_rows(table.read(), [("a", 1), ("b", 1)])
    table.apply(rows(("a", 2), ("c", 2)), "second")
    table.apply(rows(("a", 1), ("b", 1)), "first")
    assert_same_rows(table.read(), [("a", 2), ("b", 1), ("c", 2)])
    assert_same_rows(
        read_stored_table(spark, f"{tmp_path}/state", ["key"]), table.read()
    )


def test_compaction_preserves_results(spark, tmp_path, rows):
    keyed_table = KeyedTable(spark, f"{tmp_path}/keyed", SCHEMA, ["key"])
    totals_table = AggregateTable(
        spark,
        f"{tmp_path}/totals",
        SCHEMA,
        lambda df: df.groupBy("key").agg(F.sum("value").alias("value")),
    )
    keyed_table.FAN_IN = totals_table.FAN_IN = 2
    for value, key in enumerate(["a", None, "a", "b", None, "c", "c"]):
        keyed_table.apply(rows((key, value)))
        totals_table.apply(rows((key, value)))
    assert_same_rows(keyed_table.read(), [("a", 2), ("b", 3), (None, 4), ("c", 6)])
    assert_same_rows(totals_table.read(), [("a", 2), ("b", 3), (None, 5), ("c", 11)])
    assert len({path.split("/")[-2] for path in keyed_table.read().inputFiles()}) == 3
    assert len(keyed_table.superseded_folders()) == 4

    expired_dirs = [Path(path).parent.name for path in keyed_table.superseded_folders()]
    shutil.copytree(
        tmp_path / "keyed",
        tmp_path / "expired",
        ignore=shutil.ignore_patterns(*expired_dirs),
    )
    vacuumed_table = KeyedTable(spark, f"{tmp_path}/expired", SCHEMA, ["key"])
    vacuumed_table.FAN_IN = 2
    vacuumed_table.apply(rows(("b", 7)))
    assert_same_rows(vacuumed_table.read(), [("a", 2), ("b", 7), (None, 4), ("c", 6)])


def test_rejects_label_with_path_traversal(spark, tmp_path, rows):
    with pytest.raises(ValueError, match="label"):
        BatchTable(spark, str(tmp_path), SCHEMA).write(rows(), "../elsewhere")


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_rejects_work_dir_with_glob_characters(spark):
    with pytest.raises(ValueError, match="pattern"):
        resolve_work_dir(spark, "/data/run[1]")


def make_stub_session(master, conf):
    """Return a minimal session stub for `get_shared_dir`, with the checkpoint directory initially unset."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_session_never_falls_back_to_local_dir():
    assert (
        get_shared_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", {}))


def test_local_session_creates_and_reuses_temp_dir():
    session = make_stub_session("local[2]", {})
    assert Path(get_shared_dir(session)).is_dir()
    assert get_shared_dir(session) == get_shared_dir(session)
