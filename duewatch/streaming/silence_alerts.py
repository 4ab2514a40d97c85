"""Inactivity alerts for partners with no loads within the SLA."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from duewatch.functions.business_days import add_weekdays
from duewatch.functions.clock import to_date
from duewatch.operators.partners import only_listed, filter_monitored
from duewatch.params import DEFAULT_RUN, RunParams
from duewatch.sources.schemas import DATE, TEXT, TIMESTAMP, struct_of
from duewatch.sources.store import KeyedTable
from duewatch.sources.tables import Tables
from duewatch.sources.workspace import resolve_work_dir
from duewatch.streaming.micro_batches import LiveTable

_ALERT_SCHEMA = struct_of(last_load_date=DATE, alert_date=DATE, closed_at=TIMESTAMP)
_PARTNER_SCHEMA = struct_of(
    partner_id=TEXT, first_loaded_at=TIMESTAMP, alerts=ArrayType(_ALERT_SCHEMA)
)


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = DEFAULT_RUN,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Raise an alert whenever a monitored partner's inactivity exceeds the SLA. The next load closes it."""
    tables = Tables(spark, data_dir, params)
    live_table = LiveAlerts(spark, resolve_work_dir(spark, work_dir), params.sla_days)
    live_table.follow(tables, interval)
    return filter_monitored(
        live_table.raised_by(params.run_date), tables.registry, tables.exemptions
    )


class LiveAlerts(LiveTable):
    """Maintain each partner's alert history. The last alert is open and may not be due yet.

    The loads between two alerts form a session with no gap exceeding the SLA, and further loads cannot
    split a session. The alerts are therefore the only state required: each batch's loads are merged with
    the existing sessions, which shifts, splits or retracts the alerts for the gaps they fall into.
    """

    def __init__(self, spark: SparkSession, work_dir: str, sla_days: int) -> None:
        super().__init__(f"{work_dir}/live_alerts_{sla_days}_days")
        self._table = KeyedTable(
            spark, f"{self.folder}/alerts", _PARTNER_SCHEMA, ["partner_id"]
        )
        self._sla_days = sla_days

    def source(self, tables: Tables) -> DataFrame:
        return (
            tables.stream("deliveries")
            .dropna(subset=["partner_id"])
            .select("partner_id", "loaded_at")
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        # Loads in the same bucket of `sla_days + 2` calendar days cannot have an alert between them.
        date_bucket = F.floor(
            F.unix_date(to_date("loaded_at")) / (self._sla_days + 2)
        ).alias("block")
        sessions_df = (
            batch_df.groupBy("partner_id", date_bucket)
            .agg(
                to_date(F.max("loaded_at")).alias("last_day"),
                F.min("loaded_at").alias("began_at"),
            )
            .drop("block")
        )
        if self._table.newest_label():
            sessions_df = sessions_df.unionByName(
                self._stretches(only_listed(self._table.read(), batch_df))
            )
        self._table.apply_in_turn(self._alerts_between(sessions_df), label)

    def raised_by(self, day: date) -> DataFrame:
        """Return one row per alert due on or before `day`."""
        alerts_df = self._table.read().select("partner_id", F.inline("alerts"))
        return alerts_df.filter(F.col("alert_date") <= F.lit(day))

    @staticmethod
    def _stretches(partners: DataFrame) -> DataFrame:
        """Rebuild the session preceding each alert, starting at the load that closed the previous alert."""
        alerts_df = partners.select(
            "*", F.posexplode("alerts.last_load_date").alias("place", "last_day")
        )
        session_start = F.coalesce(
            F.get("alerts", F.col("place") - 1)["closed_at"], "first_loaded_at"
        )
        return alerts_df.select(
            "partner_id", "last_day", session_start.alias("began_at")
        )

    def _alerts_between(self, sessions_df: DataFrame) -> DataFrame:
        """Derive alerts from session gaps. A partner has at most two sessions per day: one stored and one new."""
        preceding_window = (
            Window.partitionBy("partner_id")
            .orderBy("began_at")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        windowed_df = sessions_df.withColumn(
            "reach", F.max("last_day").over(preceding_window)
        )
        closes_alert = to_date("began_at") > self._due_date(F.col("reach"))
        closed_alerts = F.collect_list(
            F.when(closes_alert, self._alert(F.col("reach"), F.col("began_at")))
        )
        open_alert = self._alert(F.max("last_day"), F.lit(None).cast(TIMESTAMP))
        return windowed_df.groupBy("partner_id").agg(
            F.min("began_at").alias("first_loaded_at"),
            F.array_append(F.sort_array(closed_alerts), open_alert).alias("alerts"),
        )

    def _due_date(self, last_load_date: Column) -> Column:
        return add_weekdays(last_load_date, self._sla_days + 1)

    def _alert(self, last_load_date: Column, closed_at: Column) -> Column:
        return F.struct(last_load_date, self._due_date(last_load_date), closed_at).cast(
            _ALERT_SCHEMA
        )
