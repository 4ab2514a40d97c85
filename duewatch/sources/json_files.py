"""Read and write notices and audit documents in the JSON formats expected by the mail sender and auditors."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from duewatch.functions.clock import format_iso_timestamp
from duewatch.functions.columns import is_true
from duewatch.scale.ranking import with_rank
from duewatch.sources.schemas import INT, NOTICE_CONTENT_SCHEMA, TEXT, struct_of
from duewatch.sources.small_frames import create_literal_df
from duewatch.sources.store import JSON_LINES, BatchTable, FileFormat, RunTable

# Maps column and nested field names to their JSON keys, where the two differ.
JSON_KEYS = {
    "to_addr": "to",
    "cc_addr": "cc",
    "meta": "_metadata",
    "partner_id": "distribuidor_id",
    "original_to": "destinatario_original",
    "original_cc": "cc_original",
    "send_mode": "modo",
    "days_late": "dias_atraso",
    "executed_at": "data_execucao",
    "run_mode": "modo",
    "sent_count": "enviados",
    "error_count": "erros",
    "details": "detalhes",
    "logged_text": "timestamp",
}

# Limit the file size because dispatch reads each saved file as a single row.
_SMALL_JSON_FILES = FileFormat(
    JSON_LINES.name, {**JSON_LINES.options, "maxRecordsPerFile": "10000"}
)

# Keep the metadata as raw JSON so that a type mismatch in it cannot make the whole file unreadable.
_PAYLOAD_SCHEMA = struct_of(to=TEXT, cc=TEXT, subject=TEXT, body=TEXT, _metadata=TEXT)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_json_keys(data_type: DataType) -> DataType:
    """Recursively rename the fields of a data type to their JSON keys."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_json_keys(data_type.elementType))
    if isinstance(data_type, StructType):
        return struct_of(
            **{
                JSON_KEYS.get(field.name, field.name): _with_json_keys(field.dataType)
                for field in data_type
            }
        )
    return data_type


def _rename_by_position(
    df: DataFrame, source: StructType, target: StructType
) -> DataFrame:
    """Rename columns and nested fields by position."""
    return df.select(
        *(
            F.col(old).cast(new.dataType).alias(new.name)
            for old, new in zip(source.names, target)
        )
    )


def message_json() -> Column:
    """Serialize a notice for the mail sender as a compact JSON object, excluding the metadata."""
    message = F.struct(
        F.col("to_addr").alias("to"),
        F.coalesce("cc_addr", F.lit("")).alias("cc"),
        "subject",
        "body",
        "importance",
    )
    return F.to_json(message, {"ignoreNullFields": "false"})


class JsonFiles:
    """Labelled batches of notices or documents stored as UTF-8 JSON Lines, using `JSON_KEYS` and explicit nulls."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._schema = schema
        self._file_schema = _with_json_keys(schema)
        self._table = BatchTable(
            spark, path, self._file_schema, file_format=_SMALL_JSON_FILES
        )

    def save(self, df: DataFrame, label: str, replace: bool = True) -> DataFrame:
        """Write a batch alongside the existing batches and read it back.

        If the label already exists, `replace` controls whether that batch is replaced.
        """
        write = self._table.write if replace else self._table.write_once
        saved_df = write(
            _rename_by_position(df, self._schema, self._file_schema), label
        )
        return _rename_by_position(saved_df, self._file_schema, self._schema)

    def read(self, label: str | None = None) -> DataFrame:
        """Read the batch with the given label, or all batches by default."""
        return _rename_by_position(
            self._table.read(label), self._file_schema, self._schema
        )


class AuditFiles:
    """Nested JSON audit documents, partitioned by run. Documents are shuffled only if `page_keys` are given."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, *page_keys: str
    ) -> None:
        self._schema = schema
        self._file_schema = _with_json_keys(schema)
        self._table = RunTable(spark, path, self._file_schema, page_keys, JSON_LINES)

    def save(self, runs_df: DataFrame, documents_df: DataFrame) -> None:
        """Replace the documents for the given runs, leaving other runs unchanged."""
        self._table.replace(
            runs_df, _rename_by_position(documents_df, self._schema, self._file_schema)
        )

    def read(self) -> DataFrame:
        """Read the current documents for all runs."""
        return _rename_by_position(self._table.read(), self._file_schema, self._schema)


class RunDocuments:
    """Audit documents for daily runs. Each is a single JSON object with one entry per line.

    This layout allows parallel reads and writes. Concatenating the part files in file name order yields the full
    document; a small run has a single part file.
    """

    _ENTRY = struct_of(
        partner_id=TEXT,
        to_addr=TEXT,
        cc_addr=TEXT,
        subject=TEXT,
        status=TEXT,
        logged_text=TEXT,
    )
    _HEADING = (
        "executed_at",
        "run_mode",
        "total_payloads",
        "sent_count",
        "error_count",
    )
    _END = "]}"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = BatchTable(
            spark, path, struct_of(value=TEXT), file_format=FileFormat("text", {})
        )

    def __contains__(self, label: str) -> bool:
        return label in self._table.labels()

    def save(
        self, label: str, header: dict, log_df: DataFrame, order_by: Sequence[str]
    ) -> None:
        """Write or replace the document for `label`. The `order_by` columns must uniquely identify each log row."""
        fields = {
            JSON_KEYS.get(name, name): value
            for name, value in {**header, "details": []}.items()
        }
        envelope_rows = [
            (0, json.dumps(fields).removesuffix(self._END)),
            (2, self._END),
        ]
        sort_key = F.struct(*order_by)
        (min_key,) = log_df.agg(F.to_json(F.min(sort_key))).first()
        entry = F.struct(
            *self._ENTRY.names[:-1], format_iso_timestamp("logged_at")
        ).cast(_with_json_keys(self._ENTRY))
        line = F.concat(
            F.when(F.to_json(sort_key) == min_key, " ").otherwise(","),
            F.to_json(entry, JSON_LINES.options),
        )
        entries_df = log_df.select(
            F.lit(1).alias("section"), *order_by, line.alias("value")
        )
        envelope_df = create_literal_df(
            self._spark, envelope_rows, struct_of(section=INT, value=TEXT)
        )
        self._table.write(
            entries_df.unionByName(envelope_df, allowMissingColumns=True).orderBy(
                "section", *order_by
            ),
            label,
        )

    def read(self, label: str) -> tuple[dict, DataFrame]:
        """Return a document's header and its entries, numbered by a 1-based `entry_pos`."""
        lines_df = self._table.read(label)
        line = F.col("value")
        fields = json.loads(
            lines_df.filter(line.startswith("{")).first().value + self._END
        )
        entry = (
            F.from_json(F.substr(line, F.lit(2)), _with_json_keys(self._ENTRY))
            .cast(self._ENTRY)
            .alias("entry")
        )
        order_by = (
            "_metadata.file_name",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("line"),
        )
        entries_df = lines_df.filter(F.left(line, F.lit(1)).isin(" ", ",")).select(
            *order_by, entry
        )
        ranked_df = with_rank(entries_df, "entry_pos", entries_df.columns[:-1]).select(
            "entry_pos", "entry.*"
        )
        return {
            name: fields[JSON_KEYS.get(name, name)] for name in self._HEADING
        }, ranked_df


def read_payload_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read saved notice files as the `payload_files` table. `file_id` is a hash of the file name and contents.

    JSON Lines files written by the daily run are converted to a JSON array of messages with their metadata.
    """
    text = F.col("value")
    is_notice_jsonl = (
        text.startswith("{")
        & F.get_json_object(F.substring_index(text, "\n", 1), "$.notice_id").isNotNull()
    )
    json_array = F.concat(
        F.lit("["),
        F.replace(F.btrim(text, F.lit("\n")), F.lit("\n"), F.lit(",")),
        F.lit("]"),
    )
    notices = F.from_json(json_array, ArrayType(_with_json_keys(NOTICE_CONTENT_SCHEMA)))
    return spark.read.text(paths, wholetext=True).select(
        F.xxhash64("_metadata.file_name", text).alias("file_id"),
        F.lit(None).cast("long").alias("run_id"),
        F.coalesce(
            F.when(is_notice_jsonl, F.to_json(notices, {"ignoreNullFields": "false"})),
            text,
        ).alias("file_text"),
    )


def unpack_payloads(files_df: DataFrame) -> DataFrame:
    """Parse the JSON array in each notice file's `file_text` and explode it into one row per element.

    A file is `readable` only if it is a single complete array of objects. Empty and unreadable files yield one
    row with a null `payload_pos`; unreadable files also keep their raw text in `unread_text`. `message` is the
    element's JSON without the `_metadata` key.
    """
    # Spark's parser accepts a single object as an array and ignores anything after the first value. To detect
    # both cases, wrap the text in an outer array and append a sentinel that the text itself cannot contain.
    sentinel = F.md5("file_text")
    wrapped = F.concat(
        F.lit("["), "file_text", F.lit(',[{"to":"'), sentinel, F.lit('"}]]')
    )
    parsed_df = files_df.withColumn(
        "_parts",
        F.from_json(
            wrapped, ArrayType(ArrayType(_PAYLOAD_SCHEMA)), _STRICT_JSON_OPTIONS
        ),
    )

    elements = F.get("_parts", 0)
    is_complete = F.get(F.get("_parts", 1), 0)["to"] == sentinel
    validated_df = parsed_df.withColumn(
        "readable", is_true(is_complete & F.forall(elements, F.isnotnull))
    )
    elements_with_json = F.arrays_zip(
        elements.alias("payload"),
        F.from_json("file_text", "array<string>").alias("text"),
    )
    exploded_df = validated_df.select(
        "file_id",
        "run_id",
        "readable",
        F.when(~F.col("readable"), F.col("file_text")).alias("unread_text"),
        F.when(F.col("readable"), elements_with_json).alias("_elements"),
    ).select("*", F.posexplode_outer("_elements").alias("_place", "_element"))
    return exploded_df.select(
        "file_id",
        "run_id",
        "readable",
        "unread_text",
        (F.col("_place") + 1).alias("payload_pos"),
        F.from_json("_element.payload._metadata", "distribuidor_id string")[
            "distribuidor_id"
        ].alias("partner_id"),
        F.col("_element.payload.to").alias("to_addr"),
        F.col("_element.payload.cc").alias("cc_addr"),
        "_element.payload.subject",
        "_element.payload.body",
        _drop_metadata(F.col("_element.text")).alias("message"),
    )


def _drop_metadata(element: Column) -> Column:
    # Variant preserves JSON value types but rejects objects with duplicate keys, so fall back to string values.
    maps = (
        F.from_json(element, f"map<string, {value_type}>")
        for value_type in ("variant", "string")
    )
    return F.coalesce(
        *(
            F.to_json(F.map_filter(map_col, lambda key, _: key != JSON_KEYS["meta"]))
            for map_col in maps
        )
    )
