"""Point-in-time replay of lateness checks, using only the deliveries loaded as of each check."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from duewatch.functions.business_days import days_late, subtract_weekdays
from duewatch.functions.clock import to_date, start_of_day
from duewatch.functions.columns import is_true
from duewatch.operators.freshness import BRANCH_KEYS
from duewatch.operators.lateness import is_overdue
from duewatch.operators.notices import with_partner_id
from duewatch.operators.partners import (
    with_match_flag,
    distinct_partner_ids,
    without_listed,
)
from duewatch.operators.runs import run_cutoff
from duewatch.scale.joins import salted_join
from duewatch.scale.skew import find_heavy_keys, apply_with_single_shuffle
from duewatch.sources.schemas import BIGINT, DATE, INT, TIMESTAMP, struct_of
from duewatch.sources.small_frames import collect_distinct_dates, create_literal_df

# Maximum number of checks replayed per pass over the deliveries. Also bounds the size of the broadcast schedule.
CHECKS_PER_PASS = 10_000

_CHECK = struct_of(run_id=BIGINT, run_date=DATE, seen_until=TIMESTAMP, cutoff=DATE)
_LOAD_PERIOD = struct_of(
    load_day=DATE, after=TIMESTAMP, until=TIMESTAMP, first_check=INT, strictest=DATE
)


def get_replayable_runs(runs: DataFrame) -> DataFrame:
    """Return the scheduled runs with a valid SLA limit as checks, each with its as-of timestamp and cutoff."""
    checks = runs.select(
        "run_id",
        "run_date",
        F.col("started_at").alias("seen_until"),
        run_cutoff().alias("cutoff"),
    )
    return checks.filter(F.col("cutoff").isNotNull())


def replay_late_branches(
    checks: DataFrame,
    deliveries: DataFrame,
    registry: DataFrame,
    exemptions: DataFrame,
    skips: DataFrame,
) -> DataFrame:
    """Return the branches that each check from `get_replayable_runs` would have flagged as late."""
    late = find_late_at_checks(
        checks, deliveries, registry, exemptions, skips, BRANCH_KEYS
    )
    delay = days_late("last_file_date", "run_date").alias("days_late")
    return late.select("run_id", *BRANCH_KEYS, "last_file_date", delay)


def compute_daily_coverage(
    queue: DataFrame,
    deliveries: DataFrame,
    registry: DataFrame,
    exemptions: DataFrame,
    skips: DataFrame,
    sla_days: int,
) -> DataFrame:
    """For each day with notices, count the partners late at the start of the day and how many were notified."""
    notified = with_partner_id(queue).select(
        "partner_id", to_date("created_at").alias("run_date")
    )
    days = notified.select("run_date").distinct()
    checks = days.select(
        F.unix_date("run_date").cast("long").alias("run_id"),
        "run_date",
        (start_of_day("run_date") - F.expr("INTERVAL 1 MICROSECOND")).alias(
            "seen_until"
        ),
        subtract_weekdays("run_date", sla_days).alias("cutoff"),
    )
    late = find_late_at_checks(
        checks, deliveries, registry, exemptions, skips, ["partner_id"]
    )
    return (
        with_match_flag(late, notified, "got_notice", on=["partner_id", "run_date"])
        .unionByName(days, allowMissingColumns=True)
        .groupBy(F.col("run_date").alias("notice_date"))
        .agg(
            F.count("partner_id").alias("late_count"),
            F.count_if("got_notice").alias("notified"),
        )
        .withColumn("coverage", F.try_divide("notified", "late_count"))
    )


def find_late_at_checks(
    checks: DataFrame,
    deliveries: DataFrame,
    registry: DataFrame,
    exemptions: DataFrame,
    skips: DataFrame,
    keys: Sequence[str],
    checks_per_pass: int = CHECKS_PER_PASS,
) -> DataFrame:
    """Return one row per check and late partner or branch (`keys`), excluding unmonitored and skipped partners.

    To avoid a cross join of deliveries and checks, each delivery is assigned to the first check at or after
    its load time. A running maximum then gives the last file date for the range of checks until the next load.
    """
    # The collected set is bounded: at most one entry per partner and calendar day.
    skipped_days = skips.groupBy("partner_id").agg(
        F.collect_set("run_date").alias("skipped_days")
    )
    monitored = without_listed(distinct_partner_ids(registry), exemptions).join(
        skipped_days, "partner_id", "left"
    )
    is_late = is_overdue("cutoff") & ~is_true(
        F.array_contains("skipped_days", F.col("run_date"))
    )
    heavy = find_heavy_keys("partner_id", deliveries)

    batch_results = []
    for schedule in _batch_checks(checks, checks_per_pass):
        seen = _with_first_check(deliveries, schedule)
        check_ranges = apply_with_single_shuffle(
            seen, "partner_id", heavy, partial(_find_late_check_ranges, keys, schedule)
        )
        indexed_checks = [(*check, index) for index, check in enumerate(schedule)]
        lookup = create_literal_df(
            checks.sparkSession, indexed_checks, struct_of(_CHECK, check=INT)
        )
        batch_results.append(
            salted_join(check_ranges, monitored, "partner_id", "inner", heavy)
            .withColumn("check", F.explode(F.sequence("first_check", "last_check")))
            .join(F.broadcast(lookup), "check")
            .filter(is_late)
        )
    return reduce(DataFrame.union, batch_results).select(
        *keys, "run_id", "run_date", "last_file_date"
    )


def _batch_checks(checks: DataFrame, batch_size: int) -> Iterator[list[Row]]:
    """Yield batches of up to `batch_size` checks, each sorted by time. Always yields at least one batch."""
    remaining = checks.select(*_CHECK.names)
    while True:
        batch = remaining.orderBy("run_id").take(batch_size)
        yield sorted(batch, key=lambda check: check.seen_until)
        if len(batch) < batch_size:
            return
        remaining = remaining.filter(F.col("run_id") > batch[-1].run_id)


def _with_first_check(deliveries: DataFrame, schedule: Sequence[Row]) -> DataFrame:
    """Return the dated deliveries visible to at least one check, each joined to its load period."""
    days = _get_load_dates(deliveries, schedule)
    periods = create_literal_df(
        deliveries.sparkSession,
        list(_get_check_intervals(schedule, days)),
        _LOAD_PERIOD,
    )
    first_day = days[0] if days else None
    loaded_at = F.col("loaded_at")
    return (
        deliveries.dropna(subset=["partner_id", "file_date"])
        .withColumn("load_day", F.greatest(to_date(loaded_at), F.lit(first_day)))
        .join(F.broadcast(periods), "load_day")
        .filter(
            (F.col("after").isNull() | (loaded_at > F.col("after")))
            & (loaded_at <= F.col("until"))
        )
    )


def _find_late_check_ranges(
    keys: Sequence[str], schedule: Sequence[Row], seen: DataFrame
) -> DataFrame:
    """Return the ranges of check indexes over which a key's `last_file_date` is constant and may be overdue.

    Most ranges end before any check has a cutoff later than their `last_file_date`, and are pruned here.
    """
    latest_per_check = seen.groupBy(*keys, "first_check", "strictest").agg(
        F.max("file_date").alias("file_date")
    )
    check_window = Window.partitionBy(*keys).orderBy("first_check")
    running_window = check_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    max_cutoff = max((check.cutoff for check in schedule), default=None)
    check_ranges = latest_per_check.select(
        *keys,
        "first_check",
        (F.lead("first_check", 1, len(schedule)).over(check_window) - 1).alias(
            "last_check"
        ),
        F.max("file_date").over(running_window).alias("last_file_date"),
        F.coalesce(F.lead("strictest").over(check_window), F.lit(max_cutoff)).alias(
            "strictest_by_end"
        ),
    )
    return check_ranges.filter(is_overdue("strictest_by_end")).drop("strictest_by_end")


def _get_load_dates(deliveries: DataFrame, schedule: Sequence[Row]) -> list[date]:
    """Return every date from the first check to the last.

    If an outlier timestamp makes that range too long, return only the first date and later dates with a load.
    """
    if not schedule:
        return []
    first = schedule[0].seen_until.date()
    last = schedule[-1].seen_until.date()
    if (last - first).days > CHECKS_PER_PASS:
        return [
            first,
            *(
                day
                for day in collect_distinct_dates(deliveries, "loaded_at")
                if day > first
            ),
        ]
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def _get_check_intervals(
    schedule: Sequence[Row], days: Sequence[date]
) -> Iterator[tuple]:
    """Yield the interval between each check and the previous one, once for each day it overlaps.

    Each row includes the index of the check that ends the interval and the maximum cutoff of earlier checks.
    """
    start = max_cutoff = None
    for index, check in enumerate(schedule):
        end = check.seen_until
        for day in days[
            bisect_left(days, (start or end).date()) : bisect_right(days, end.date())
        ]:
            yield day, start, end, index, max_cutoff
        start = end
        max_cutoff = max(max_cutoff or check.cutoff, check.cutoff)
