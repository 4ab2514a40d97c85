"""Read the input tables from Parquet, the catalog, or plain CSV and JSON files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duewatch.params import DEFAULT_RUN, RunParams
from duewatch.sources.csv_files import read_csv, read_registry_sheet
from duewatch.sources.json_files import read_payload_files
from duewatch.sources.schemas import (
    DATE,
    RECEIVED_FILE_SCHEMA,
    TABLE_SCHEMAS,
    resolve_column_names,
)
from duewatch.sources.small_frames import create_literal_df

CATALOG, TEXT_FILES = "catalog:", "text:"

# Limit the micro-batch size so a backlog does not become one batch that must be fully reprocessed after a restart.
FILES_PER_BATCH = 10_000

# Set to true if `deliveries.csv` has multiline fields. Each file is then read by a single task.
LINE_BREAKS_SETTING = "spark.duewatch.deliveryLineBreaks"

_BY_SETTING = "setting of the run"

# `loaded_at` is optional for deliveries because the daily run does not need it.
_REQUIRED_SCHEMAS = {**TABLE_SCHEMAS, "deliveries": RECEIVED_FILE_SCHEMA}


def _table(name: str) -> property:
    return property(lambda tables: tables.read(name), doc=f"The table `{name}`.")


class Tables:
    """Reader for the input tables at a given location.

    The location is one of:

    - `FOLDER`: contains `<table>.parquet` (a file or a directory) for each table;
    - `catalog:SCHEMA`: tables are looked up by name in that schema of the session catalog;
    - `text:FOLDER`: contains `<table>.csv` with a header for each flat table, and the saved notice
      files in `payload_files/`. Deliveries in this format omit `loaded_at`, which the daily run does not need.

    Only the tables a job reads need to exist. Columns are resolved by name, and a missing required column raises
    an error. Run parameters can remap delivery columns, override the exemptions and add skips.
    """

    registry = _table("partner_registry")
    deliveries = _table("deliveries")
    export_lines = _table("delivery_csv_lines")
    edits = _table("contact_edits")
    notices = _table("notice_queue")
    responses = _table("dispatch_responses")
    payload_files = _table("payload_files")
    audit_logs = _table("audit_logs")
    runs = _table("sla_runs")
    holidays = _table("holiday_calendar")

    def __init__(
        self, spark: SparkSession, location: str, params: RunParams = DEFAULT_RUN
    ) -> None:
        self._spark = spark
        self._params = params
        self._kind = next(
            (
                prefix
                for prefix in (CATALOG, TEXT_FILES)
                if str(location).startswith(prefix)
            ),
            "",
        )
        self._location = str(location).removeprefix(self._kind).rstrip("/")
        self._opened = {}

    @property
    def exemptions(self) -> DataFrame:
        """The `sla_exemptions` table, overridden by the run's `exempt_ids` if set."""
        if self._params.exempt_ids is None:
            return self.read("sla_exemptions")
        return self._literal(
            "sla_exemptions",
            [(id_, None, _BY_SETTING) for id_ in self._params.exempt_ids],
        )

    @property
    def skips(self) -> DataFrame:
        """The `run_skips` table plus the run's `skip_ids` for the run date."""
        skip_rows = [
            (self._params.run_date, id_, _BY_SETTING) for id_ in self._params.skip_ids
        ]
        return self._extended(self.read("run_skips"), "run_skips", skip_rows)

    @property
    def excused(self) -> DataFrame:
        """Partners that are not flagged as late on the run date: `exemptions` plus the run's `skip_ids`."""
        skip_rows = [(id_, None, _BY_SETTING) for id_ in self._params.skip_ids]
        return self._extended(self.exemptions, "sla_exemptions", skip_rows)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Files are listed once, so all steps of a job see the same rows."""
        if name not in self._opened:
            is_text = self._kind == TEXT_FILES
            self._opened[name] = (
                self._read_text(name)
                if is_text
                else self._as_declared(self._stored(name), name)
            )
        return self._opened[name]

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a stream with its declared schema, picking up files as they are added."""
        if self._kind == TEXT_FILES:
            raise ValueError("a stream needs Parquet or catalog tables")
        reader = self._spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if self._kind == CATALOG:
            return self._as_declared(reader.table(f"{self._location}.{name}"), name)
        # The file source requires a plain path to be a directory, so use a glob, which also matches a single file.
        stream_df = reader.schema(self._stored(name).schema).parquet(
            f"{self._location}/{{{name}.parquet}}"
        )
        return self._as_declared(stream_df, name)

    def _stored(self, name: str) -> DataFrame:
        if self._kind == CATALOG:
            return self._spark.read.table(f"{self._location}.{name}")
        path = f"{self._location}/{name}.parquet"
        try:
            return self._spark.read.parquet(path)
        except AnalysisException as exc:
            if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # The directory has no files yet, so fall back to the declared schema.
            return self._spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)

    def _read_text(self, name: str) -> DataFrame:
        path = f"{self._location}/{name}"
        if name == "payload_files":
            return read_payload_files(self._spark, path)
        if name == "partner_registry":
            return read_registry_sheet(self._spark, f"{path}.csv")
        multiline = (
            name != "deliveries"
            or self._spark.conf.get(LINE_BREAKS_SETTING, "false").lower() == "true"
        )
        return read_csv(
            self._spark,
            f"{path}.csv",
            _REQUIRED_SCHEMAS[name],
            self._mapping(name),
            line_breaks=multiline,
        )

    def _as_declared(self, df: DataFrame, name: str) -> DataFrame:
        if df.schema == TABLE_SCHEMAS[name] and not self._mapping(name):
            return df
        col_names = resolve_column_names(
            df.columns,
            _REQUIRED_SCHEMAS[name].names,
            self._mapping(name),
            f"the table {name}",
        )
        fields = [field for field in TABLE_SCHEMAS[name] if field.name in col_names]
        # Cast dates explicitly: they are often stored as strings, which `DataFrame.to` does not convert.
        date_casts = {
            field.name: F.col(field.name).cast(DATE)
            for field in fields
            if field.dataType == DATE
        }
        return df.toDF(*col_names).withColumns(date_casts).to(StructType(fields))

    def _mapping(self, name: str) -> Mapping[str, str] | None:
        return self._params.delivery_columns if name == "deliveries" else None

    def _literal(self, name: str, rows: list[tuple]) -> DataFrame:
        return create_literal_df(self._spark, rows, TABLE_SCHEMAS[name])

    def _extended(self, df: DataFrame, name: str, rows: list[tuple]) -> DataFrame:
        return df.union(self._literal(name, rows)) if rows else df
