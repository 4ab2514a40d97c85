"""The probability that an active partner breaches the SLA in the coming days.

A logistic regression is trained on weekly snapshots from every earlier week whose outcome is already
known. A partner's recent delivery history as of each snapshot date is encoded as a bitmask, so one
pass over the deliveries yields the features and labels for all dates.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from math import ceil

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.business_days import count_weekdays_between
from duewatch.functions.clock import to_date
from duewatch.params import cutoff_date
from duewatch.scale.day_sets import lowest_set_bit, single_bit
from duewatch.scale.skew import (
    aggregate_daily_totals,
    find_heavy_keys,
    estimate_num_partitions,
)
from duewatch.sources.workspace import materialize

HORIZON_DAYS = 16
ACTIVE_DAYS = 7

# Number of weeks from the scoring date back to the latest snapshot whose horizon has fully elapsed.
_FIRST_TRAINING_WEEK = ceil(HORIZON_DAYS / 7)

_RIDGE_PENALTY = 0.01


def score_late_risk(
    deliveries: DataFrame, as_of: date, sla_days: int, habit_weekdays: int
) -> DataFrame:
    """Return the `risk` and the `became_late` outcome for each partner with a file in the week before `as_of`.

    A partner becomes late if the daily check would flag it on any weekday of the horizon that starts on
    `as_of`. The risk uses only rows loaded before that day; the outcome uses all rows. Features for each
    snapshot date use a lookback window of `habit_weekdays` weekdays.
    """
    if not 5 <= habit_weekdays <= 62:
        raise ValueError(f"habit_weekdays must be from 5 to 62, got {habit_weekdays}")
    examples = materialize(_build_examples(deliveries, as_of, sla_days, habit_weekdays))
    features = _build_features(F.col("history"))
    with_features = examples.withColumns(features)
    log_odds = _fit(with_features.filter(F.col("weeks_back") > 0), list(features))
    # Round off floating-point noise that depends on the order in which partial sums are merged.
    risk = F.round(1 / (1 + F.exp(-log_odds)), 6).alias("risk")
    return with_features.filter(F.col("weeks_back") == 0).select(
        "partner_id", risk, "became_late"
    )


def _build_examples(
    deliveries: DataFrame, as_of: date, sla_days: int, habit_weekdays: int
) -> DataFrame:
    """Build one row per active partner and weekly snapshot date, with its `history` bitmask and label.

    Bit n of the history is set if, as of that date, a file had been loaded for the day n + 1 weekdays earlier.
    """
    files = deliveries.select("partner_id", "file_date", "loaded_at").dropna(
        subset=["partner_id", "file_date"]
    )
    heavy_keys = find_heavy_keys("partner_id", files)
    num_partitions = estimate_num_partitions(deliveries)
    # Each partner's days land in one partition, so the weekly aggregation needs no further shuffle.
    file_days = (
        aggregate_daily_totals(
            files,
            "partner_id",
            "file_date",
            heavy_keys,
            num_partitions,
            loaded_at=F.min,
        )
        .withColumn("load_day", F.datediff(to_date("loaded_at"), F.lit(as_of)))
        .withColumns(
            {
                "day": F.datediff("file_date", F.lit(as_of)),
                "ago": count_weekdays_between("file_date", as_of),
            }
        )
    )
    # Explode each file day to every snapshot whose lookback window or horizon includes it.
    weeks_back = F.col("weeks_back")
    week_bounds = F.floor((F.col("ago") - habit_weekdays) / 5), F.floor(
        (HORIZON_DAYS - 1 - F.col("day")) / 7
    )
    exploded = file_days.withColumn(
        "weeks_back", F.explode(F.sequence(*(week.cast("int") for week in week_bounds)))
    )
    exploded = exploded.filter((weeks_back == 0) | (weeks_back >= _FIRST_TRAINING_WEEK))

    day_offset = F.col("day") + 7 * weeks_back
    weekdays_ago = F.col("ago") - 5 * weeks_back
    was_known = (F.col("load_day") < -7 * weeks_back) & (day_offset < 0)
    affects_label = day_offset.between(-ACTIVE_DAYS, HORIZON_DAYS - 1) & (
        (weeks_back == 0) | (F.col("load_day") < 0)
    )
    examples = exploded.groupBy("partner_id", "weeks_back").agg(
        F.bool_or(was_known & (day_offset >= -ACTIVE_DAYS)).alias("is_active"),
        F.bit_or(
            F.when(
                was_known & (weekdays_ago < habit_weekdays), single_bit(weekdays_ago)
            )
        ).alias("history"),
        F.bit_or(F.when(affects_label, single_bit(day_offset + ACTIVE_DAYS))).alias(
            "around"
        ),
    )
    became_late = reduce(
        Column.__or__,
        (
            F.col("around").bitwiseAND(mask) == 0
            for mask in _on_time_day_masks(as_of, sla_days)
        ),
    )
    return examples.filter("is_active").select(
        "partner_id", "weeks_back", "history", became_late.alias("became_late")
    )


def _on_time_day_masks(as_of: date, sla_days: int) -> list[int]:
    """Return, for each weekday of the horizon, a bitmask of the file dates that satisfy the SLA."""
    origin = as_of - timedelta(days=ACTIVE_DAYS)
    horizon = (as_of + timedelta(days=offset) for offset in range(HORIZON_DAYS))
    sla_windows = (
        (cutoff_date(day, sla_days) - origin, day - origin)
        for day in horizon
        if day.weekday() < 5
    )
    return [
        sum(1 << bit for bit in range(max(start.days, 0), end.days + 1))
        for start, end in sla_windows
    ]


def _build_features(history: Column) -> dict[str, Column]:
    """Build features for the length, frequency and recency of a partner's delivery gaps."""
    history_length = F.length(F.bin(history))
    missed_days = (single_bit(history_length) - 1).bitwiseXOR(history)
    two_day_gaps = missed_days.bitwiseAND(F.shiftright(missed_days, 1))
    three_day_gaps = two_day_gaps.bitwiseAND(F.shiftright(missed_days, 2))
    current_gap_days = lowest_set_bit(history)

    def compute_gap_rate(gap_mask: Column) -> Column:
        gap_starts = gap_mask.bitwiseAND(F.bitwise_not(F.shiftright(gap_mask, 1)))
        return F.bit_count(gap_starts) / F.bit_count(history)

    return {
        "silent_now": current_gap_days,
        "silent_two_days_now": (current_gap_days >= 2).cast("int"),
        "file_days_last_week": F.bit_count(history.bitwiseAND(0b11111)),
        "silent_share": F.bit_count(missed_days) / history_length,
        "two_day_gap_rate": compute_gap_rate(two_day_gaps),
        "three_day_gap_rate": F.sqrt(compute_gap_rate(three_day_gaps)),
        "tenure": F.log(history_length),
    }


def _fit(examples: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the model and return the log-odds of becoming late, using a smoothed base rate if either class is absent."""
    n_late, n_total = examples.agg(F.count_if("became_late"), F.count("*")).first()
    if n_late in (0, n_total):
        return F.log(F.lit((n_late + 1) / (n_total - n_late + 1)))
    labelled = examples.withColumn("label", F.col("became_late").cast("double"))
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=0.01
    )
    model = regression.fit(
        VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
            labelled
        )
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
