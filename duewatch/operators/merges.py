"""Upserts into the freshness state table and the current files table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.columns import first_matching_label, zero_if_null
from duewatch.operators.freshness import BRANCH_KEYS, branch_freshness
from duewatch.scale.joins import null_safe_join, split_by_key_membership
from duewatch.scale.skew import (
    find_heavy_keys,
    repartition_by_keys,
    estimate_num_partitions,
)
from duewatch.sources.export_lines import SKIPPED
from duewatch.sources.new_files import BATCH_PREFIX, Batch, FileManifest
from duewatch.sources.schemas import BIGINT, DATE, INT, TEXT, TIMESTAMP, struct_of
from duewatch.sources.store import KeyedTable

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

FRESHNESS_STATE = struct_of(
    partner_id=TEXT,
    tax_id=TEXT,
    last_invoice_date=DATE,
    last_file_date=DATE,
    total_lines=BIGINT,
    row_count=BIGINT,
    last_change=TEXT,
    last_batch=TEXT,
)

FILE_KEYS = ("partner_id", "file_name")
# Field order sets the tie-breaking precedence between two versions of a file.
_VALUES = struct_of(line_count=INT, file_date=DATE, invoice_date=DATE, tax_id=TEXT)
_CURRENT_FILE = struct_of(
    partner_id=TEXT,
    file_name=TEXT,
    delivered=struct_of(loaded_at=TIMESTAMP, values=_VALUES),
    exported=_VALUES,
)


class FreshnessState:
    """Persisted `branch_freshness` result, updated incrementally as files are added to the delivery table.

    Each batch's label is committed together with its changes, so every row is counted exactly once.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, FRESHNESS_STATE, BRANCH_KEYS)
        self._ledger = FileManifest(spark, f"{path}_files")

    def applied_batches(self) -> list[str]:
        """Return the labels of the committed batches, oldest first."""
        return [commit.label for commit in self._table.commits()]

    def merge(self, deliveries: DataFrame, until: date | None = None) -> None:
        """Merge unprocessed rows as one batch. If `until` is set, include only rows loaded before it."""
        if batch := self._ledger.next_batch(
            deliveries, self._table.newest_label(), until
        ):
            self._table.apply_in_turn(
                _freshness_changes(self._branches(), batch), batch.label
            )

    def read(self) -> DataFrame:
        """Return the state with each row's merge action from the latest batch in `last_change`.

        The initial load does not count as a change.
        """
        in_last_batch = F.col("last_batch").isin(self.applied_batches()[1:][-1:])
        change_type = F.when(in_last_batch, F.col("last_change")).otherwise(UNCHANGED)
        return (
            self._branches().withColumn("last_change", change_type).drop("last_batch")
        )

    def _branches(self) -> DataFrame:
        return self._table.read().filter(F.col("row_count").isNotNull())


def _freshness_changes(state: DataFrame, batch: Batch) -> DataFrame:
    """Return the state rows to upsert for a batch. Branches with no rows left get a tombstone with null metrics."""
    metrics = F.struct(
        "last_invoice_date", "last_file_date", "total_lines", "row_count"
    )
    previous_metrics = F.when(F.lit(not batch.starts_over), metrics).alias("old")
    existing = state.select(
        *BRANCH_KEYS, previous_metrics, F.lit(UPDATED).alias("last_change")
    )
    incoming = branch_freshness(batch.rows.filter(F.col("partner_id").isNotNull()))
    changes = null_safe_join(incoming, existing, BRANCH_KEYS, "left").select(
        *BRANCH_KEYS,
        F.greatest("last_invoice_date", "old.last_invoice_date").alias(
            "last_invoice_date"
        ),
        F.greatest("last_file_date", "old.last_file_date").alias("last_file_date"),
        F.coalesce(
            F.col("total_lines") + zero_if_null("old.total_lines"), "old.total_lines"
        ).alias("total_lines"),
        (F.col("row_count") + zero_if_null("old.row_count")).alias("row_count"),
        F.coalesce("last_change", F.lit(INSERTED)).alias("last_change"),
        F.lit(batch.label).alias("last_batch"),
    )
    if not batch.starts_over:
        return changes
    tombstones = null_safe_join(
        state.select(*BRANCH_KEYS),
        incoming.select(*BRANCH_KEYS),
        BRANCH_KEYS,
        "left_anti",
    )
    return changes.unionByName(tombstones, allowMissingColumns=True)


class CurrentFiles:
    """Table of each file's latest delivery and latest export line, keyed by partner and file name.

    Storing both makes the result independent of the order in which deliveries and exports are merged.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _CURRENT_FILE, FILE_KEYS)
        self._ledger = FileManifest(spark, f"{path}_ledger")

    def merge_deliveries(self, deliveries: DataFrame) -> None:
        """Upsert rows from the files added to the delivery table since the last call."""
        batch_labels = [
            commit.label
            for commit in self._table.commits()
            if commit.label.startswith(BATCH_PREFIX)
        ]
        batch = self._ledger.next_batch(
            deliveries, batch_labels[-1] if batch_labels else None
        )
        if batch is None:
            return
        incoming = get_latest_versions(batch.rows, "loaded_at")
        if batch.starts_over:
            joined = incoming.join(self._table.read(), list(FILE_KEYS), "full")
            latest_version = F.col("version")
        else:
            joined = self._beside_stored(incoming, batch.rows)
            latest_version = F.greatest("version", "delivered")
        changes = joined.filter(~latest_version.eqNullSafe(F.col("delivered")))
        self._table.apply(changes.withColumn("delivered", latest_version), batch.label)

    def merge_exports(self, parsed_lines: DataFrame) -> None:
        """Upsert the last valid line of each file if it differs from the stored one."""
        incoming = get_latest_versions(parsed_lines, "line_id")
        joined = self._beside_stored(incoming, parsed_lines)
        values = F.col("version.values")
        self._table.apply(
            joined.filter(~values.eqNullSafe(F.col("exported"))).withColumn(
                "exported", values
            )
        )

    def read(self) -> DataFrame:
        """Return each file's values, preferring the export's, with the export's effect in `merge_action`."""
        exported = F.col("exported")
        delivered = F.col("delivered.values")
        action = first_matching_label(
            {INSERTED: delivered.isNull(), UPDATED: exported != delivered}, UNCHANGED
        )
        values = F.coalesce(exported, delivered)
        columns = (values[name].alias(name) for name in reversed(_VALUES.names))
        return (
            self._table.read()
            .filter(values.isNotNull())
            .select(*FILE_KEYS, *columns, action.alias("merge_action"))
        )

    def _beside_stored(self, incoming: DataFrame, source: DataFrame) -> DataFrame:
        # Read the keys from `source` rather than the aggregated `incoming` rows to avoid a shuffle.
        matched, _ = split_by_key_membership(self._table.read(), source, FILE_KEYS)
        return incoming.join(matched, list(FILE_KEYS), "left")


def group_by_file(files: DataFrame) -> GroupedData:
    """Group rows by partner and file name, with a hash of both as the leading key.

    Selecting a version makes Spark sort by the grouping keys. Ids and names share long prefixes, so the
    leading hash avoids most string comparisons.
    """
    return files.groupBy(F.hash(*FILE_KEYS), *FILE_KEYS)


def get_latest_versions(files: DataFrame, order_col: str) -> DataFrame:
    """Return the latest `version` per partner and file name by `order_col`, breaking ties on `values`."""
    version = F.max(
        F.struct(order_col, F.struct(*_VALUES.names).alias("values"))
    ).alias("version")
    keyed_files = files.dropna(subset=FILE_KEYS)
    # Most files have one version, so sorting for partial aggregation only pays off when the keys are skewed.
    if not find_heavy_keys(
        "file", keyed_files.select(F.hash(*FILE_KEYS).alias("file"))
    ):
        keyed_files = repartition_by_keys(
            keyed_files, estimate_num_partitions(files), *FILE_KEYS
        )
    return group_by_file(keyed_files).agg(version).select(*FILE_KEYS, "version")


def find_unmergeable_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return export lines that are invalid or lack a partner or file name, with their raw text and reject reason."""
    has_key = F.col("partner_id").isNotNull() & F.col("file_name").isNotNull()
    reason = F.coalesce("reject_reason", F.lit("no_key")).alias("reason")
    rejected_lines = parsed_lines.filter((F.col("outcome") != SKIPPED) & ~has_key)
    return rejected_lines.select("line_id", "export_file", "raw_line", reason)
