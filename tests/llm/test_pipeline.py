"""Tests for the pipeline stages on a synthetic corpus with known cases. "grumbo" is a placeholder toxic word."""

from string import ascii_letters

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from duewatch.llm.frames import stored
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    create_documents_df,
    mutate_text,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    to_multiset,
    new_intermediate_tables,
    sample_dir,
)

pytestmark = pytest.mark.filterwarnings("ignore:the targets cannot")

EXTRA_COLUMNS = ("score", "rejected", "spans", "kept_text", "topic", "selected")
PASSAGE = generate_text("passage", 51)


def write_corpus(spark, data_dir, rows, toxic_ids):
    docs = with_clashing_columns(
        create_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        *EXTRA_COLUMNS,
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labeled_ids = [row[0] for row in rows if row[0] in range(300)]
    labels = {
        "doc_id": labeled_ids,
        "toxic": [int(doc_id in toxic_ids) for doc_id in labeled_ids],
    }
    pq.write_table(
        pa.table(labels, pa.schema(dict.fromkeys(labels, pa.int64()))),
        data_dir / "labels.parquet",
    )
    return spark.read.parquet(str(data_dir / "documents.parquet"))


def test_each_stage_affects_only_expected_rows(spark, tmp_path):
    toxic_ids = {*range(0, 300, 5), 400}
    rows = [
        (
            i,
            generate_text(i, 40) + " grumbo" * (i in toxic_ids),
            "en",
            "web" if i % 4 else "books",
        )
        for i in range(401)
    ]
    rows += [
        (500, generate_text("copied", 200)),
        (501, generate_text("copied", 200)),
        (502, mutate_text(generate_text("copied", 200), 1, 2)),
    ]
    rows += [
        (600, f"Before:{PASSAGE}!after"),
        (601, f"{PASSAGE}\n{generate_text(601, 80)}"),
        (602, generate_text(602, 51) * 2),
    ]
    docs = write_corpus(spark, tmp_path, [*rows, *edge_case_rows()], toxic_ids)

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    original, non_toxic, deduped, trimmed, mixed, encoded = (
        result.collect() for result in results
    )

    assert_same_rows(
        non_toxic, [row for row in original if row.doc_id not in toxic_ids]
    )
    assert sorted(
        row[0] for row in (to_multiset(non_toxic) - to_multiset(deduped)).elements()
    ) == [501, 502, 904, 2**63 - 1]
    changed = {
        row.doc_id: (row.text, row.n_chars) for row in trimmed if row not in deduped
    }
    assert changed == {
        600: ("Before:!after", 13),
        601: (f"\n{generate_text(601, 80)}", len(generate_text(601, 80)) + 1),
    }
    assert {row.doc_id for row in deduped} - {row.doc_id for row in trimmed} == {
        602,
        907,
    }
    assert to_multiset(mixed) < to_multiset(trimmed)
    assert_same_rows(
        [(row.doc_id, row.decoded) for row in encoded if row.doc_id != 908],
        [(row.doc_id, row.text or "") for row in mixed if row.doc_id != 908],
    )
    assert_clashing_columns_kept(encoded)
    assert all(row[name] == name for row in encoded for name in EXTRA_COLUMNS)


def test_removes_repeated_passages_over_fifty_words_regardless_of_word_length(spark):
    over_limit, at_limit, repeated_in_doc = (
        " ".join(map(str, numbers))
        for numbers in (range(51), range(50, 100), range(51, 0, -1))
    )
    letters = " ".join(ascii_letters[:51])
    expected_by_input = {
        f"Before:{over_limit}!after": "Before:!after",
        f"{over_limit}\nmore": "\nmore",
        f"é {letters}": "é ",
        f"({letters})": "()",
        f"{repeated_in_doc} and {repeated_in_doc}": " and ",
        **{text: text for text in (f"one {at_limit} two", f"three {at_limit} four")},
    }
    docs = create_documents_df(spark, enumerate(expected_by_input)).withColumn(
        "n_chars", F.length("text")
    )
    trimmed_df = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert_same_rows(
        trimmed_df.select("doc_id", "text"), list(enumerate(expected_by_input.values()))
    )


def test_run_retains_one_intermediate_table_per_stage(spark):
    with new_intermediate_tables(spark) as remaining_tables:
        encoded_df = corpus_pipeline.run(spark, sample_dir("sf0.001"))
    assert len(remaining_tables) == len(corpus_pipeline.STAGES)
    assert encoded_df.collect()


def test_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, [], set())
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
