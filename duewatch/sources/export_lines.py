"""Strict parsing and storage of raw lines from delivery table CSV exports, with a quarantine for invalid lines.

Spark's CSV reader silently accepts unclosed quotes and loosely formatted dates. Exports must be validated
line by line, so each line is checked against RFC 4180 before its fields are cast to the declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.columns import first_matching_label
from duewatch.sources.schemas import (
    DATE,
    INT,
    RECEIVED_FILE_SCHEMA,
    TABLE_SCHEMAS,
    TEXT,
    struct_of,
)
from duewatch.sources.store import BatchTable

HEADER = ",".join(RECEIVED_FILE_SCHEMA.names)
LOADED = "loaded"
REJECTED = "rejected"
SKIPPED = "skipped"

# Possessive quantifiers prevent backtracking, which keeps matching linear in the line length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_TYPE_PATTERNS = {DATE: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", INT: r"\A-?[0-9]+\z"}

PARSED_LINE_SCHEMA = struct_of(
    TABLE_SCHEMAS["delivery_csv_lines"],
    RECEIVED_FILE_SCHEMA,
    reject_reason=TEXT,
    outcome=TEXT,
)


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate each `raw_line`, adding `outcome`, `reject_reason` and the six typed delivery columns.

    Blank lines and headers are 'skipped'. A line is 'rejected' with reason 'shape' if it is not a single
    six-field record, 'date' if a date is not a valid yyyy-MM-dd, or 'count' if the line count is not a 32-bit
    integer. Only 'loaded' lines have parsed values; empty fields become null and whitespace is preserved.
    """
    line = F.col("raw_line")
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    fields = F.when(is_plain, F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), _parse_quoted_fields(line)
    )
    split_df = _with_columns_evaluated_once(lines_df, _fields=fields)

    raw_values = {
        name: F.nullif(F.get("_fields", i), F.lit(""))
        for i, name in enumerate(RECEIVED_FILE_SCHEMA.names)
    }
    typed_values = dict(raw_values)
    for field in RECEIVED_FILE_SCHEMA:
        if field.dataType in _TYPE_PATTERNS:
            raw_value = raw_values[field.name]
            typed_values[field.name] = F.when(
                raw_value.rlike(_TYPE_PATTERNS[field.dataType]),
                raw_value.try_cast(field.dataType),
            )
    typed_df = _with_columns_evaluated_once(split_df, **typed_values)

    def has_parse_error(name: str) -> Column:
        return raw_values[name].isNotNull() & F.col(name).isNull()

    is_skipped = line.isNull() | line.isin("", HEADER)
    reject_conditions = {
        "shape": ~F.array_size("_fields").eqNullSafe(len(RECEIVED_FILE_SCHEMA)),
        "date": has_parse_error("invoice_date") | has_parse_error("file_date"),
        "count": has_parse_error("line_count"),
    }
    validated_df = typed_df.withColumn(
        "reject_reason", F.when(~is_skipped, first_matching_label(reject_conditions))
    ).withColumn(
        "outcome",
        first_matching_label(
            {SKIPPED: is_skipped, REJECTED: F.col("reject_reason").isNotNull()}, LOADED
        ),
    )
    is_loaded = F.col("outcome") == LOADED
    return validated_df.withColumns(
        {name: F.when(is_loaded, F.col(name)) for name in typed_values}
    ).drop("_fields")


def parse_valid_deliveries(lines_df: DataFrame) -> DataFrame:
    """Return the valid export lines as typed delivery rows."""
    return (
        parse_export_lines(lines_df)
        .filter(F.col("outcome") == LOADED)
        .select(*RECEIVED_FILE_SCHEMA.names)
    )


def _parse_quoted_fields(record: Column) -> Column:
    """Split a well-formed CSV record into fields, stripping enclosing quotes and unescaping doubled ones."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.transform(
        fields,
        lambda field: F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        ),
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so the optimiser cannot inline their expressions into every filter."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


class ExportStore:
    """A table of parsed export lines, partitioned by outcome.

    A single write populates both the typed delivery table and the quarantine, so the two stay consistent
    and no line is parsed twice.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = BatchTable(
            spark, path, PARSED_LINE_SCHEMA, partition_by=["outcome"]
        )

    def load_new(self, lines_df: DataFrame) -> DataFrame:
        """Append the lines whose `line_id` is not yet in the table, and return them as stored."""
        return self._table.append_new(self._parsed(lines_df), ["line_id"])

    def load_batch(self, lines_df: DataFrame, batch_label: str) -> DataFrame:
        """Idempotently load the next micro-batch of a stream, and return it as stored."""
        return self._table.write_in_turn(self._parsed(lines_df), batch_label)

    def deliveries(self) -> DataFrame:
        """Return the accepted lines as typed delivery rows."""
        return (
            self._table.read()
            .filter(F.col("outcome") == LOADED)
            .select("line_id", *RECEIVED_FILE_SCHEMA.names)
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source file, raw text and reject reason."""
        rejected_df = self._table.read().filter(F.col("outcome") == REJECTED)
        return rejected_df.select("line_id", "export_file", "raw_line", "reject_reason")

    @staticmethod
    def _parsed(lines_df: DataFrame) -> DataFrame:
        raw_if_rejected = F.when(F.col("outcome") == REJECTED, F.col("raw_line"))
        return parse_export_lines(lines_df).withColumn("raw_line", raw_if_rejected)
