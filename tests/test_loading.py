"""Tests for the data written by the load and merge jobs. All rows, including malformed ones, are synthetic."""

import gzip
import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from duewatch.operators.lateness import check_units
from duewatch.params import DEFAULT_RUN
from duewatch.plans import (
    daily_check,
    daily_run,
    data_quality,
    dispatching,
    loading,
    trends,
)
from duewatch.sources.csv_files import read_csv, read_registry_sheet
from duewatch.sources.export_lines import HEADER, ExportStore
from duewatch.sources.schemas import (
    DELIVERIES_SCHEMA,
    RECEIVED_FILE_SCHEMA,
    REGISTRY_SCHEMA,
)
from duewatch.sources.store import RunTable, read_stored_table
from duewatch.sources.tables import Tables
from tests.support import (
    add_rows,
    assert_same_rows,
    july_at,
    delivery,
    july,
    make_registry_rows,
    stop_while_writing,
    read_committed_rows,
    write_tables,
)

JULY_1 = date(2026, 7, 1)


def export_lines(*lines):
    return [
        {"line_id": id_, "export_file": "e.csv", "raw_line": line}
        for id_, line in enumerate(lines)
    ]


def test_setup_adds_table_metadata_and_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        result = loading.delivery_table_setup(
            spark, awkward_dir, work_dir=tmp_path / "it's", table_name="setup.files"
        )
    dates = [row.file_date or date.max for row in result.collect()]
    assert dates == sorted(dates)
    assert len(dates) == Tables(spark, awkward_dir).deliveries.count()
    assert spark.catalog.getTable("setup.files").description
    commented_columns = [
        column.name
        for column in spark.catalog.listColumns("setup.files")
        if column.description
    ]
    assert commented_columns == RECEIVED_FILE_SCHEMA.names
    assert (
        spark.sql("SHOW TBLPROPERTIES setup.files ('quality')").first().value
        == "silver"
    )


def test_reload_overwrites_table_and_csv_and_preserves_special_characters(
    spark, awkward_dir, tmp_path
):
    rows = [
        delivery("A", JULY_1, tax_id="007", file_name=name)
        for name in ('a "b", c.csv', " x\r\ny\\", None)
    ]
    data_dir = write_tables(tmp_path / "tables", deliveries=rows)
    for source in (awkward_dir, data_dir):
        counts = loading.delivery_table_reload(
            spark, source, work_dir=tmp_path / "work", table_name="reload.files"
        )
    assert [row.row_count for row in counts.collect()] == [3, 3]
    expected = Tables(spark, data_dir).deliveries.drop("loaded_at")
    assert_same_rows(spark.table("reload.files"), expected)
    latest_csv = max(tmp_path.glob("work/received_files_csv/*/*"))
    assert_same_rows(read_csv(spark, str(latest_csv), RECEIVED_FILE_SCHEMA), expected)


def test_managed_table_is_never_overwritten(spark, empty_dir, tmp_path):
    spark.sql(f"CREATE SCHEMA managed LOCATION '{tmp_path}'")
    spark.range(3).write.saveAsTable("managed.files")
    for job in (loading.delivery_table_setup, loading.delivery_table_reload):
        with pytest.raises(ValueError, match="not an external table"):
            job(spark, empty_dir, table_name="managed.files")
    assert spark.table("managed.files").count() == 3


def test_jobs_read_catalog_tables(spark, awkward_dir, tmp_path):
    spark.sql(f"CREATE SCHEMA sales LOCATION '{tmp_path}'")
    for name in ("deliveries", "partner_registry", "sla_exemptions"):
        Tables(spark, awkward_dir).read(name).drop("loaded_at").write.saveAsTable(
            f"sales.{name}"
        )
    assert_same_rows(
        daily_check.late_partners(spark, "catalog:sales"),
        daily_check.late_partners(spark, awkward_dir),
    )


def test_registry_sheet_resolves_columns_by_header_name(spark, tmp_path):
    cells = dict.fromkeys(reversed(REGISTRY_SCHEMA.names), "N/A")
    cells.update(registry_pos="4", registry_tax_id="0012", notes="x")
    header = ";".join(cells).replace("partner_id", "ID")
    row = ";".join(cells.values())
    sheet = tmp_path / "sheet.csv"
    sheet.write_text(f"{header}\r\n{row}\r\n", encoding="utf-8-sig")
    registry = read_registry_sheet(
        spark, str(sheet), ";", headings={"ID": "partner_id"}
    )
    assert registry.collect() == [(4, None, "N/A", None, "0012", *[None] * 6)]
    with pytest.raises(ValueError, match="lacks the required columns: partner_id$"):
        read_registry_sheet(spark, str(sheet), ";")


def test_registry_sheet_resolves_headers_per_file(spark, tmp_path):
    def write_csv(name, position, columns):
        cells = [
            str(position) if column == "registry_pos" else column.split()[0]
            for column in columns
        ]
        (tmp_path / name).write_text(
            ",".join(f'"{column}"' for column in columns) + "\n" + ",".join(cells)
        )

    write_csv("first.csv", 1, REGISTRY_SCHEMA.names)
    write_csv(
        "second [100%], {new}.csv",
        2,
        ["a heading\non two lines", *reversed(REGISTRY_SCHEMA.names)],
    )
    assert_same_rows(
        read_registry_sheet(spark, str(tmp_path)),
        [(pos, *REGISTRY_SCHEMA.names[1:]) for pos in (1, 2)],
    )
    write_csv(
        "third.csv",
        3,
        [name.replace("email_partner", "phone") for name in REGISTRY_SCHEMA.names],
    )
    with pytest.raises(
        ValueError, match="third.csv lacks the required columns: email_partner$"
    ):
        read_registry_sheet(spark, str(tmp_path))


def test_large_delivery_csv_is_read_in_parallel_by_column_name(spark, tmp_path):
    header = "partner_id,tax_id,file_date,invoice_date,line_count,file_name\n"
    (tmp_path / "deliveries.csv").write_text(
        header + "A,007,2026-07-02,2026-07-01,5,a.csv\n" * 3000
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    deliveries = Tables(session, f"text:{tmp_path}").deliveries
    assert deliveries.rdd.getNumPartitions() >= 10
    assert deliveries.collect() == [("A", "007", july(1), july(2), 5, "a.csv")] * 3000


def test_import_maps_columns_is_idempotent_and_rejects_missing_columns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables", deliveries=[delivery("A", JULY_1, file_name="")] * 2
    )
    csv_dir = tmp_path / "files"
    work_dir = tmp_path / "work"
    column_mapping = {"cnpj": "tax_id"}
    csv_dir.mkdir()
    text = 'file_name,extra,line_count,file_date,invoice_date,CNPJ,partner_id\n"b,\n""x""",?,3,,2026-07-01,007, B\n'
    (csv_dir / "b.csv.gz").write_bytes(gzip.compress(text.encode()))
    expected = [("table", "A", None, None, JULY_1, None, "")] * 2 + [
        ("csv", " B", "007", JULY_1, None, 3, 'b,\n"x"')
    ]
    for _ in range(2):
        loading.import_deliveries(
            spark, data_dir, work_dir, str(csv_dir), column_mapping
        )
        assert_same_rows(
            read_stored_table(spark, f"{work_dir}/imported_deliveries"), expected
        )

    (csv_dir / "c.csv").write_text(text.replace("CNPJ", "phone"))
    with pytest.raises(
        ValueError, match=r"c.csv lacks the required columns: cnpj \(tax_id\)$"
    ):
        loading.import_deliveries(
            spark, data_dir, tmp_path / "refused", str(csv_dir), column_mapping
        )
    assert not (tmp_path / "refused").exists()


def test_csv_load_quarantines_malformed_lines_and_is_idempotent(spark, tmp_path):
    lines = [
        HEADER,
        'A,007,"",2026-07-01,-3,"a ""b"", c"',
        'A,7,,,1,"open',
        "A,7,,2026-02-30,x,f",
        "A,7,,, 1,f",
        "",
    ]
    data_dir = write_tables(
        tmp_path / "tables", delivery_csv_lines=export_lines(*lines)
    )
    work_dir = tmp_path / "work"
    for _ in range(2):
        loading.delivery_csv_load(spark, data_dir, work_dir)
    store = ExportStore(spark, f"{work_dir}/loaded_exports")
    assert store.deliveries().collect() == [
        (1, "A", "007", None, JULY_1, -3, 'a "b", c')
    ]
    reasons = zip((2, 3, 4), ("shape", "date", "count"))
    assert_same_rows(
        store.quarantine(),
        [(id_, "e.csv", lines[id_], reason) for id_, reason in reasons],
    )


def test_export_merge_recovers_from_interrupted_write_and_is_idempotent(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "tables",
        deliveries=[
            delivery("A", JULY_1, file_name=name, line_count=1)
            for name in ("same", "fixed")
        ],
        delivery_csv_lines=export_lines(
            "A,,,2026-07-01,1,same",
            "A,,,2026-07-01,2,fixed",
            "A,,,,3,new",
            ",,,,4,keyless",
            "bad",
        ),
    )
    work_dir = tmp_path / "work"
    with stop_while_writing("current_files"):
        loading.delivery_export_merge(spark, data_dir, work_dir)
    for _ in range(2):
        merged = loading.delivery_export_merge(spark, data_dir, work_dir).select(
            "file_name", "line_count", "merge_action"
        )
        assert_same_rows(
            merged,
            [("same", 1, "unchanged"), ("fixed", 2, "updated"), ("new", 3, "inserted")],
        )
    assert sorted(
        row["reason"] for row in read_committed_rows(work_dir / "merge_quarantine")
    ) == ["no_key", "shape"]


def test_freshness_state_merges_each_row_once_without_rereading_history(
    spark, tmp_path
):
    work_dir = tmp_path / "work"
    july_2 = date(2026, 7, 2)
    history = [
        delivery("A", date(2026, 6, 30), line_count=1),
        delivery("A", july_2, line_count=2),
    ]
    data_dir = write_tables(
        tmp_path / "the tables",
        deliveries=[*history, delivery("B", JULY_1)],
        partner_registry=make_registry_rows("A"),
    )
    initial_state = loading.freshness_state_merge(spark, data_dir, work_dir)

    # Zero out the file but preserve its size and mtime, so any attempt to reread the history fails.
    (history_file,) = tmp_path.glob("the tables/deliveries.parquet/*")
    original_stat = history_file.stat()
    history_file.write_bytes(bytes(original_stat.st_size))
    os.utime(history_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    add_rows(
        data_dir,
        "deliveries",
        [delivery("A", date(2026, 6, 1), line_count=4, loaded_at=datetime(2026, 7, 8))],
    )
    location = "catalog:history"
    spark.sql(f"CREATE SCHEMA history LOCATION '{tmp_path}/schema'")
    spark.catalog.createTable(
        "history.deliveries", str(history_file.parent), schema=DELIVERIES_SCHEMA
    )

    state_at_cutoff = loading.freshness_state_merge(
        spark, location, work_dir, until=date(2026, 7, 8)
    )
    assert_same_rows(
        state_at_cutoff.drop("last_change"), initial_state.drop("last_change")
    )
    with stop_while_writing("freshness_state"):
        loading.freshness_state_merge(spark, location, work_dir)
    for _ in range(2):
        state = loading.freshness_state_merge(spark, location, work_dir)
        assert sorted(state.collect()) == [
            ("A", None, None, july_2, 7, 3, "updated"),
            ("B", None, None, JULY_1, None, 1, "unchanged"),
        ]

    tables = Tables(spark, data_dir)
    assert (
        check_units(tables.registry, state, tables.exemptions, DEFAULT_RUN)
        .first()
        .days_late
        == 9
    )


@pytest.mark.parametrize(
    "job", [loading.freshness_state_merge, loading.delivery_export_merge]
)
def test_incremental_merge_matches_full_rebuild(spark, tmp_path, job):
    def make_row(name, day, line_count, loaded_at, partner="A"):
        return delivery(
            partner,
            july(day),
            file_name=name,
            line_count=line_count,
            loaded_at=loaded_at,
        )

    def merge_and_verify():
        incremental_rows = (
            job(spark, data_dir, tmp_path / "work").drop("last_change").collect()
        )
        assert_same_rows(incremental_rows, job(spark, data_dir).drop("last_change"))
        return incremental_rows

    exports = export_lines("A,,,2026-07-03,5,exported", "A,,,2026-07-03,6,both")
    initial_rows = [
        make_row("a", 1, 1, july_at(10)),
        make_row("gone", 1, 1, july_at(1), "Z"),
    ]
    data_dir = write_tables(
        tmp_path / "tables", deliveries=initial_rows, delivery_csv_lines=exports
    )
    results = [merge_and_verify()]
    equal_time = make_row("b", 14, 10, july_at(10))
    earlier_time = make_row("a", 2, 90, july_at(2))
    corrected = make_row("a", 1, 7, july_at(11))
    for rows in (
        [equal_time, earlier_time],
        [
            corrected,
            make_row("exported", 3, 4, july_at(3)),
            make_row("both", 3, 6, july_at(3)),
        ],
    ):
        add_rows(data_dir, "deliveries", rows)
        results.append(merge_and_verify())

    oldest_file = min(tmp_path.glob("tables/deliveries.parquet/*"))
    pq.write_table(pq.read_table(oldest_file)[:1], oldest_file)
    results.append(merge_and_verify())
    assert len(set(map(frozenset, results))) == 4


def test_freshness_state_is_unchanged_without_new_deliveries(spark, tmp_path):
    data_dir = write_tables(tmp_path, deliveries=[delivery("A", date(2026, 6, 30))])
    assert [
        row.last_change
        for row in loading.freshness_state_merge(spark, data_dir).collect()
    ] == ["unchanged"]


def test_quarantine_records_rule_violations_per_row(spark, tmp_path):
    valid_row = delivery("A", JULY_1, tax_id="0" * 14, line_count=0)
    rows = [
        valid_row,
        valid_row,
        valid_row,
        {**valid_row, "partner_id": "a", "line_count": -1},
    ]
    data_dir = write_tables(
        tmp_path / "tables", deliveries=rows, partner_registry=make_registry_rows("A")
    )
    data_quality.delivery_quality_report(spark, data_dir, tmp_path)
    quarantined = sorted(
        (row["broken_rules"], row["copies"])
        for row in read_committed_rows(tmp_path / "delivery_quarantine")
    )
    assert quarantined == [
        (["repeated_row"], 2),
        (["unregistered", "bad_line_count"], 1),
    ]


def test_contact_merge_is_idempotent(spark, tmp_path):
    edit = {"edited_at": datetime(2026, 7, 1), "new_value": "new@firm.example"}
    targets = [("A", "email_partner"), ("A", "phone"), ("Z", "email_extra")]
    edits = [
        {**edit, "edit_id": i, "partner_id": partner, "field_name": field}
        for i, (partner, field) in enumerate(targets)
    ]
    registry = make_registry_rows(
        "A", partner_name="Firm", email_extra="kept@firm.example"
    )
    results = []
    for run_name in ("first", "second"):
        data_dir = write_tables(
            tmp_path / run_name, partner_registry=registry, contact_edits=edits
        )
        results += data_quality.registry_contact_merge(
            spark, data_dir, tmp_path / run_name
        ).collect()
        registry = read_committed_rows(tmp_path / run_name / "merged_registry")
    assert results == [
        (1, "A", "new@firm.example", None, "kept@firm.example", count)
        for count in (1, 0)
    ]
    assert registry[0]["partner_name"] == "Firm"
    invalid_edits = {
        row["edit_id"]: row["reason"]
        for row in read_committed_rows(tmp_path / "first" / "unusable_edits")
    }
    assert invalid_edits == {1: "unknown_field", 2: "unregistered_partner"}


def test_replay_overwrites_only_selected_run_even_when_result_is_empty(spark, tmp_path):
    runs = [
        {
            "run_id": day,
            "run_date": date(2026, 7, day),
            "started_at": datetime(2026, 7, day, 8),
            "sla_days": 3,
        }
        for day in (13, 14)
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        sla_runs=runs,
        partner_registry=make_registry_rows("A"),
        deliveries=[delivery("A", JULY_1)],
    )
    assert trends.run_replay(spark, data_dir, tmp_path).count() == 2
    add_rows(
        data_dir,
        "run_skips",
        [{"run_date": date(2026, 7, day), "partner_id": "A"} for day in (13, 14)],
    )
    replayed = trends.run_replay(spark, data_dir, tmp_path, run_ids=[14])
    run_table = RunTable(
        spark, f"{tmp_path}/late_lists", replayed.schema, ["partner_id"]
    )
    assert run_table.read().collect() == [(13, "A", None, JULY_1, 8)]


def test_daily_run_and_simulated_dispatch_read_csv_and_json_sources(spark, tmp_path):
    columns = REGISTRY_SCHEMA.names[1:]
    sheet = [
        columns,
        *(
            [partner if name == "partner_id" else "nan" for name in columns]
            for partner in "AB"
        ),
    ]
    files = {
        "partner_registry.csv": "\n".join(map(",".join, sheet)),
        "deliveries.csv": f"{HEADER}\nB,007,,2026-07-01,5,b.csv\n",
        "sla_exemptions.csv": "partner_id,agreed_days,reason\n",
        "payload_files/today.json": '[\n  {"to": "p@firm.example", "subject": "olá"}\n]',
    }
    (tmp_path / "payload_files").mkdir()
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")

    location = f"text:{tmp_path}"
    assert daily_check.late_partners(spark, location).collect() == [
        (2, "B", "007", None, JULY_1, 10)
    ]
    assert daily_run.daily_sla_run(spark, location).first().sent_count == 1
    assert [
        row.subject
        for row in dispatching.simulated_dispatch_run(spark, location).collect()
    ] == ["olá"]
