"""The delivery table in the session catalog, including its table and column comments.

The table is external and each load is written to a new directory. Replacing it therefore only updates
the catalog metadata: no files are deleted, and queries reading the previous load can finish.
"""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from duewatch.sources.schemas import RECEIVED_FILE_SCHEMA

TABLE_COMMENT = "One row for each sales data file received from a partner."
TABLE_PROPERTIES = {"quality": "silver"}
COLUMN_COMMENTS = {
    "partner_id": "Code of the partner that sent the file.",
    "tax_id": "Tax id of the sending branch: 14 digits, kept as text.",
    "invoice_date": "Date of the newest invoice in the file.",
    "file_date": "Day on which the file landed.",
    "line_count": "Number of lines in the file.",
    "file_name": "Name under which the partner sent the file.",
}


class DeliveryCatalogTable:
    """The external delivery table `[catalog.]schema.table`, with its data files under `base_path`."""

    def __init__(self, spark: SparkSession, name: str, base_path: str) -> None:
        if not re.fullmatch(r"\w+(\.\w+){1,2}", name, re.ASCII):
            raise ValueError(
                f"the table's name must be schema.table or catalog.schema.table, got {name!r}"
            )
        self._spark = spark
        self._name = name
        self._folder = base_path

    def read(self) -> DataFrame:
        """Read the table using the schema declared in the catalog."""
        return self._spark.read.table(self._name)

    def create_or_replace(self) -> None:
        """Create an empty table, replacing any existing one. Also creates the parent schema if it is missing."""
        self._create(self._new_location())

    def append(self, deliveries_df: DataFrame) -> None:
        """Append rows to the table."""
        deliveries_df.to(RECEIVED_FILE_SCHEMA).write.insertInto(self._name)

    def overwrite(self, deliveries_df: DataFrame) -> None:
        """Overwrite the table. Readers see the previous load until the new one is complete."""
        exists = self._exists()
        location = self._new_location()
        deliveries_df.to(RECEIVED_FILE_SCHEMA).write.parquet(location)
        if exists:
            self._spark.sql(
                f"ALTER TABLE {self._name} SET LOCATION {_quote_sql_string(location)}"
            )
        else:
            self._create(location)

    def _new_location(self) -> str:
        return f"{self._folder}/load-{uuid4().hex}"

    def _exists(self) -> bool:
        catalog = self._spark.catalog
        if not catalog.tableExists(self._name):
            return False
        if catalog.getTable(self._name).tableType != "EXTERNAL":
            raise ValueError(
                f"{self._name} is not an external table, so replacing it would delete its data"
            )
        return True

    def _create(self, location: str) -> None:
        schema_name = self._name.rpartition(".")[0]
        self._spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema_name} LOCATION {_quote_sql_string(self._folder)}"
        )
        if self._exists():
            self._spark.sql(f"DROP TABLE {self._name}")
        columns_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()} COMMENT {_quote_sql_string(COLUMN_COMMENTS[field.name])}"
            for field in RECEIVED_FILE_SCHEMA
        )
        properties_ddl = ", ".join(
            f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
            for key, value in TABLE_PROPERTIES.items()
        )
        self._spark.sql(
            f"CREATE TABLE {self._name} ({columns_ddl}) USING parquet LOCATION {_quote_sql_string(location)} "
            f"COMMENT {_quote_sql_string(TABLE_COMMENT)} TBLPROPERTIES ({properties_ddl})"
        )


def _quote_sql_string(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
