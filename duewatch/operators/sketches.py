"""Low-cost approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.functions.clock import start_of_month, whole_seconds_since
from duewatch.functions.text import parse_recipients
from duewatch.operators.notices import deduplicate_notices
from duewatch.sources.small_frames import create_calendar_df

# A theta sketch of 2^14 entries is exact up to that many ids, with a standard error of 0.8% beyond.
_THETA_LOG_ENTRIES = 14

# The rank error of a quantile is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 1000
_PERCENTILES = (50, 90, 99)

# Frequent-item sketches are pre-aggregated into this many groups so that no single task merges all of them.
_MERGE_GROUPS = 256


def estimate_active_senders(
    deliveries: DataFrame,
    start_date: date,
    end_date: date,
    windows: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """For each day, estimate the distinct senders over each trailing window (`windows`, in days).

    The deliveries are scanned once to build one sketch per day; only the sketches are replicated across
    windows. A theta sketch depends only on the set of ids, so row order and duplicates do not affect it.
    """
    max_window = max(windows)
    in_range = F.col("file_date").between(
        F.lit(start_date - timedelta(days=max_window - 1)), F.lit(end_date)
    )
    # Hash the id first because the sketch ignores empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("partner_id"), _THETA_LOG_ENTRIES).alias(
        "senders"
    )
    daily = (
        deliveries.filter(in_range & F.col("partner_id").isNotNull())
        .groupBy("file_date")
        .agg(sketch)
    )
    exploded = daily.withColumn(
        "report_date",
        F.explode(F.sequence("file_date", F.date_add("file_date", max_window - 1))),
    )

    age = F.datediff("report_date", "file_date")
    unions = {
        f"active_{days}d": F.theta_union_agg(
            F.when(age < days, F.col("senders")), _THETA_LOG_ENTRIES
        )
        for days in windows
    }
    return (
        exploded.filter(
            F.col("report_date").between(F.lit(start_date), F.lit(end_date))
        )
        .unionByName(
            create_calendar_df(
                deliveries.sparkSession, start_date, end_date, "report_date"
            ),
            allowMissingColumns=True,
        )
        .groupBy("report_date")
        .agg(
            *(
                F.theta_sketch_estimate(union).alias(name)
                for name, union in unions.items()
            )
        )
    )


def estimate_monthly_quantiles(deliveries: DataFrame) -> DataFrame:
    """For each load month, estimate percentiles of load delay (seconds since the file date) and line count."""
    measures = {
        "load_delay_seconds": whole_seconds_since("file_date", "loaded_at"),
        "line_count": F.col("line_count").cast("long"),
    }
    fractions = [percentile / 100 for percentile in _PERCENTILES]
    summaries = (
        F.struct(
            F.count(name).alias("value_count"),
            F.percentile_approx(name, fractions, _QUANTILE_ACCURACY).alias("quantiles"),
        ).alias(name)
        for name in measures
    )
    with_measures = deliveries.withColumns(
        {"month_start": start_of_month("loaded_at"), **measures}
    )
    monthly = with_measures.groupBy("month_start").agg(*summaries)
    unpivoted = monthly.unpivot(
        "month_start", list(measures), "measure_name", "summary"
    )
    quantiles = (
        F.col("summary.quantiles")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(_PERCENTILES)
    )
    return unpivoted.filter(F.col("summary.value_count") > 0).select(
        "month_start", "measure_name", "summary.value_count", *quantiles
    )


def find_heavy_hitter_mailboxes(queue: DataFrame, min_share: float) -> DataFrame:
    """Return the mailboxes that receive at least `min_share` of all notice copies, with estimated notice counts.

    There are no false negatives, and no mailbox below half of `min_share` is reported.
    """
    notices = deduplicate_notices(queue, "to_addr", "cc_addr")
    recipients = notices.select(
        F.explode(parse_recipients("to_addr", "cc_addr")).alias("address")
    )
    # A sketch that tracks n items overcounts by less than 3/n of its rows, and an item outside its top k
    # accounts for at most 1/k of them. These sizes bound each error to a tenth of `min_share`.
    top_k = F.call_function(
        "approx_top_k",
        F.col("address"),
        F.lit(ceil(10 / min_share)),
        F.lit(ceil(30 / min_share)),
    )
    groups = (
        recipients.withColumn("group", F.pmod(F.spark_partition_id(), _MERGE_GROUPS))
        .groupBy("group")
        .agg(top_k.alias("top"), F.count("*").alias("copies"))
    )
    estimates = (
        groups.select(F.inline("top"))
        .groupBy(F.col("item").alias("address"))
        .agg(F.sum("count").alias("notice_estimate"))
    )
    total_copies = groups.agg(F.sum("copies")).scalar()
    return estimates.filter(
        F.col("notice_estimate") >= total_copies * (0.75 * min_share)
    )
