"""Streaming version of the daily freshness check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.columns import zero_if_null
from duewatch.operators.freshness import BRANCH_KEYS
from duewatch.operators.lateness import is_overdue
from duewatch.operators.partners import with_match_flag, only_listed
from duewatch.params import DEFAULT_RUN, RunParams
from duewatch.sources.schemas import BIGINT, DATE, TEXT, TIMESTAMP, struct_of
from duewatch.sources.store import KeyedTable
from duewatch.sources.tables import Tables
from duewatch.sources.workspace import resolve_work_dir
from duewatch.streaming.micro_batches import LiveTable

_BRANCH_SCHEMA = struct_of(
    partner_id=TEXT,
    tax_id=TEXT,
    last_file_date=DATE,
    last_loaded_at=TIMESTAMP,
    total_lines=BIGINT,
)


def stream_freshness(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = DEFAULT_RUN,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each branch's latest file date and total line count, and flag registered branches that are late."""
    tables = Tables(spark, data_dir, params)
    live_table = LiveFreshness(spark, resolve_work_dir(spark, work_dir))
    live_table.follow(tables, interval)
    return live_table.read(tables.registry, tables.excused, params)


class LiveFreshness(LiveTable):
    """Maintain per-branch freshness with a stateful aggregation, upserting the changed rows in each batch."""

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        super().__init__(f"{work_dir}/live_freshness")
        self._branches = KeyedTable(
            spark, f"{self.folder}/branches", _BRANCH_SCHEMA, BRANCH_KEYS
        )

    def source(self, tables: Tables) -> DataFrame:
        deliveries_df = tables.stream("deliveries").filter(
            F.col("partner_id").isNotNull()
        )
        return deliveries_df.groupBy(*BRANCH_KEYS).agg(
            F.max("file_date").alias("last_file_date"),
            F.max("loaded_at").alias("last_loaded_at"),
            zero_if_null(F.sum("line_count")).alias("total_lines"),
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        if label == self._branches.newest_label():
            # The upsert is already committed, but the state store only advances if the batch is fully evaluated.
            batch_df.count()
        self._branches.apply_in_turn(batch_df, label)

    def read(
        self, registry_df: DataFrame, exemptions_df: DataFrame, params: RunParams
    ) -> DataFrame:
        """Return the registered branches with an `is_late` flag.

        The flag is computed at read time: a partner becomes late by sending no data, so no batch would set it.
        """
        registered_df = with_match_flag(
            only_listed(self._branches.read(), registry_df), exemptions_df, "is_exempt"
        )
        return registered_df.select(
            *_BRANCH_SCHEMA.names,
            (is_overdue(params.cutoff) & ~F.col("is_exempt")).alias("is_late"),
        )
