"""Ingestion of the partner sheet and the deliveries, and incremental updates of derived tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.operators import lateness, merges
from duewatch.params import DEFAULT_RUN, RunParams
from duewatch.sources import export_lines
from duewatch.sources.catalog import DeliveryCatalogTable
from duewatch.sources.csv_files import CSV, read_csv, read_registry_sheet
from duewatch.sources.schemas import RECEIVED_FILE_SCHEMA
from duewatch.sources.store import BatchTable
from duewatch.sources.tables import Tables
from duewatch.sources.workspace import materialize, resolve_work_dir

DELIVERY_TABLE = "duewatch.received_files"


def delivery_table_setup(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = DEFAULT_RUN,
    work_dir: str | None = None,
    table_name: str = DELIVERY_TABLE,
) -> DataFrame:
    """Create and populate the documented delivery table in the catalog, and return each row's calendar status."""
    table = DeliveryCatalogTable(
        spark, table_name, f"{resolve_work_dir(spark, work_dir)}/catalog"
    )
    table.create_or_replace()
    table.append(Tables(spark, data_dir, params).deliveries)
    return lateness.calendar_status(table.read(), params.run_date)


def delivery_table_reload(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = DEFAULT_RUN,
    work_dir: str | None = None,
    table_name: str = DELIVERY_TABLE,
) -> DataFrame:
    """Overwrite the catalog table and its CSV copy with a full load, and return control totals for both."""
    deliveries = Tables(spark, data_dir, params).deliveries
    folder = resolve_work_dir(spark, work_dir)
    table = DeliveryCatalogTable(spark, table_name, f"{folder}/catalog")
    csv_copy = BatchTable(
        spark, f"{folder}/received_files_csv", RECEIVED_FILE_SCHEMA, file_format=CSV
    )
    table.overwrite(deliveries)
    csv_copy.write(deliveries, "full_load")
    table_totals, csv_totals = (
        lateness.compute_load_control_totals(df, params.run_date).select(
            F.lit(name).alias("stored_as"), "*"
        )
        for name, df in (("table", table.read()), ("csv", csv_copy.read()))
    )
    return table_totals.union(csv_totals)


def registry_load(
    spark: SparkSession,
    data_dir: str,
    sheet: str | None = None,
    separator: str = ",",
    headings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the partner sheet from delimited files, with all columns as strings and missing values as nulls.

    Args:
        sheet: the file or directory to load. If omitted, the registry table is exported and read back.
        headings: a mapping from sheet headers to registry column names, where they differ.
    """
    if sheet is None:
        sheet = f"{resolve_work_dir(spark)}/partner_sheet"
        Tables(spark, data_dir).registry.write.options(**CSV.options).csv(
            sheet, sep=separator
        )
    return read_registry_sheet(spark, sheet, separator, headings)


def import_deliveries(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    csv_files: str | None = None,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import a delivery table and CSV files with source-specific column names into one typed table.

    Overwrites `imported_deliveries`, tagging each row with its `source_kind`, 'table' or 'csv'.
    Nothing is written if the table or any file is missing a column.

    Args:
        csv_files: a file or directory to import along with `deliveries`. Each file is parsed using its own header.
        columns: a mapping from source to target column names, where they differ.
    """
    sources = {
        "table": Tables(
            spark, data_dir, replace(DEFAULT_RUN, delivery_columns=columns)
        ).deliveries
    }
    if csv_files:
        sources["csv"] = read_csv(spark, csv_files, RECEIVED_FILE_SCHEMA, columns)
    tagged_dfs = (
        df.select(F.lit(kind).alias("source_kind"), *RECEIVED_FILE_SCHEMA.names)
        for kind, df in sources.items()
    )
    imported = reduce(DataFrame.union, tagged_dfs)
    table = BatchTable(
        spark,
        f"{resolve_work_dir(spark, work_dir)}/imported_deliveries",
        imported.schema,
    )
    return table.write(imported, "full_import")


def delivery_csv_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the CSV export lines into a typed table, quarantine the invalid ones, and return the union of both."""
    store = export_lines.ExportStore(
        spark, f"{resolve_work_dir(spark, work_dir)}/loaded_exports"
    )
    store.load_new(Tables(spark, data_dir).export_lines)
    rejected = store.quarantine().select("line_id", "reject_reason")
    return store.deliveries().unionByName(rejected, allowMissingColumns=True)


def delivery_export_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the CSV exports into the `current_files` table, keyed by partner and file name.

    Each call merges the deliveries added since the previous call, then the exports, and writes only
    the changed rows. Invalid lines and lines without a key go to `merge_quarantine`.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_work_dir(spark, work_dir)
    current_files = merges.CurrentFiles(spark, f"{folder}/current_files")
    current_files.merge_deliveries(tables.deliveries)

    # Materialize so the lines are parsed once and Spark has the size statistics to broadcast a small export.
    parsed_lines = materialize(export_lines.parse_export_lines(tables.export_lines))
    rejected = merges.find_unmergeable_lines(parsed_lines)
    BatchTable(spark, f"{folder}/merge_quarantine", rejected.schema).append_new(
        rejected, ["line_id"]
    )
    current_files.merge_exports(parsed_lines)
    return current_files.read()


def freshness_state_merge(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    history_until: date = date(2026, 7, 1),
    until: date | None = None,
) -> DataFrame:
    """Merge the rows added since the previous call into the per-branch freshness state, as one batch.

    Only the table's new files are read, regardless of their row timestamps. If a previously merged file has been
    rewritten or removed, the state is rebuilt, so it always matches a full recompute.

    The result can replace `branch_freshness` in the daily check. Its `last_change` column records how the
    last batch affected each row.

    Args:
        history_until: the first call bootstraps the state from the rows loaded before this date.
        until: defer the rows loaded on or after this date to a later call.
    """
    deliveries = Tables(spark, data_dir).deliveries
    state = merges.FreshnessState(
        spark, f"{resolve_work_dir(spark, work_dir)}/freshness_state"
    )
    if not state.applied_batches():
        state.merge(deliveries, until=history_until)
    state.merge(deliveries, until)
    return state.read()
