"""Daily forecasts of the number of lines in each partner's files.

Log file size is modelled as the sum of three components: a global weekday effect, the partner's
deviation from that effect, and the partner's current level. Residuals are clipped so that outliers
such as a broken export do not distort the forecast.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions.clock import start_of_day
from duewatch.functions.columns import zero_if_null
from duewatch.scale.skew import find_heavy_keys, apply_with_single_shuffle
from duewatch.sources.workspace import materialize

HORIZON_DAYS = 14
ACTIVE_DAYS = 30

# Half-life of the exponential decay that weights each day in a partner's level.
_HALF_LIFE_DAYS = 10
# Shrinkage prior: a partner's weekday effect is estimated as if this many extra days had shown no effect.
_PRIOR_DAYS = 6
# Clipping limits for natural-log residuals, before and after removing the global weekday effect.
_RAW_CLIP, _ADJUSTED_CLIP = 1.5, 0.5
# Sizes that differ only in their lowest bits form a band. A day has at most 32,768 bands, of 65,536 sizes each.
_BAND_BITS = 16


def forecast_file_sizes(deliveries: DataFrame, as_of: date) -> DataFrame:
    """Forecast `expected_lines` for each recently active partner and each day of the horizon starting on `as_of`.

    The model is fitted on all rows loaded before that day. `actual_lines` is the median size of the files
    actually delivered, for comparison.
    """
    valid_files = deliveries.dropna(subset=["partner_id", "file_date"]).filter(
        F.col("line_count") > 0
    )
    horizon_end = as_of + timedelta(days=HORIZON_DAYS - 1)
    training_files = valid_files.filter(F.col("loaded_at") < start_of_day(as_of))
    heavy_keys = find_heavy_keys("partner_id", deliveries)
    daily_sizes = materialize(
        apply_with_single_shuffle(
            training_files, "partner_id", heavy_keys, _daily_sizes
        )
    )

    global_effects = _fit_global_weekday_effects(daily_sizes)
    forecast_date = F.explode(F.sequence(F.lit(as_of), F.lit(horizon_end)))
    weekday = F.weekday("forecast_date")
    log_size = (
        F.col("level")
        + global_effects[weekday]
        + zero_if_null(F.try_element_at("own_effects", weekday))
    )
    forecast = (
        _fit_partner_components(daily_sizes, global_effects, as_of)
        .withColumn("forecast_date", forecast_date)
        .select(
            "partner_id",
            "forecast_date",
            F.round(F.exp(log_size), 3).alias("expected_lines"),
        )
    )
    horizon_files = valid_files.filter(F.col("file_date").between(as_of, horizon_end))
    actuals = _median_sizes(
        materialize(
            apply_with_single_shuffle(
                horizon_files, "partner_id", heavy_keys, _count_files_by_size
            )
        )
    )
    return forecast.join(actuals, ["partner_id", "forecast_date"], "left")


def _daily_sizes(files: DataFrame) -> DataFrame:
    """Compute each partner's mean `log_size` per day, and the median of those daily means as `typical`."""
    by_day = files.distinct().groupBy("partner_id", "file_date")
    partner_median = F.median("log_size").over(Window.partitionBy("partner_id"))
    daily_sizes = by_day.agg(_fixed_point_mean(F.log("line_count")).alias("log_size"))
    return daily_sizes.withColumns(
        {"weekday": F.weekday("file_date"), "typical": partner_median}
    )


def _fixed_point_sum(value: Column) -> Column:
    """Sum in fixed point (millionths), so the result is independent of row order."""
    return F.sum((value * 1e6).cast("long")) / 1e6


def _fixed_point_mean(value: Column) -> Column:
    return _fixed_point_sum(value) / F.count("*")


def _clip(value: Column, limit: float) -> Column:
    return F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))


def _fit_global_weekday_effects(daily_sizes: DataFrame) -> Column:
    """Return an array of seven weekday effects, Monday first, with 0 for weekdays without deliveries."""
    residual = _clip(F.col("log_size") - F.col("typical"), _RAW_CLIP)
    effects = dict(
        daily_sizes.groupBy("weekday").agg(_fixed_point_mean(residual)).collect()
    )
    return F.lit([effects.get(weekday, 0.0) for weekday in range(7)])


def _fit_partner_components(
    daily_sizes: DataFrame, global_effects: Column, as_of: date
) -> DataFrame:
    """Estimate the `level` and the `own_effects` map, keyed by weekday, for each recently active partner."""
    residual = _clip(
        F.col("log_size") - F.col("typical") - global_effects[F.col("weekday")],
        _ADJUSTED_CLIP,
    )
    # Future-dated files contribute to the size estimates, but carry no recency information.
    age = F.when(
        F.col("file_date") < F.lit(as_of), F.datediff(F.lit(as_of), "file_date")
    )
    weight = zero_if_null(F.pow(0.5, age / _HALF_LIFE_DAYS))
    by_weekday = daily_sizes.repartition("partner_id").groupBy(
        "partner_id", "typical", "weekday"
    )
    weekday_stats = by_weekday.agg(
        F.count("*").alias("days"),
        F.min(age).alias("age"),
        _fixed_point_sum(residual).alias("residuals"),
        _fixed_point_sum(weight).alias("weights"),
        _fixed_point_sum(weight * residual).alias("weighted_residuals"),
    )
    partner_window = Window.partitionBy("partner_id")
    mean_residual = F.sum("residuals").over(partner_window) / F.sum("days").over(
        partner_window
    )
    partner_effect = (F.col("residuals") - F.col("days") * mean_residual) / (
        F.col("days") + _PRIOR_DAYS
    )
    drift = F.try_divide(
        F.sum(F.col("weighted_residuals") - F.col("weights") * F.col("own_effect")),
        F.sum("weights"),
    )
    partners = (
        weekday_stats.withColumn("own_effect", partner_effect)
        .groupBy("partner_id")
        .agg(
            (F.max("typical") + drift).alias("level"),
            F.map_from_entries(F.collect_list(F.struct("weekday", "own_effect"))).alias(
                "own_effects"
            ),
            F.min("age").alias("age"),
        )
    )
    return partners.filter(F.col("age") <= ACTIVE_DAYS)


def _count_files_by_size(files: DataFrame) -> DataFrame:
    """Count distinct files by partner, day and size, and add each size's `band`."""
    counts = (
        files.distinct()
        .groupBy("partner_id", F.col("file_date").alias("forecast_date"), "line_count")
        .count()
    )
    return counts.withColumn("band", F.shiftright("line_count", _BAND_BITS))


def _median_sizes(size_counts: DataFrame) -> DataFrame:
    """Compute the exact median file size per partner and day from the output of `_count_files_by_size`.

    Band totals identify the band containing the median, and only that band's sizes are sorted.
    Spark's built-in median would hold all of a high-volume partner's sizes for a day in one task's memory.
    """
    keys = ["partner_id", "forecast_date"]
    count = F.col("count")
    midpoint = F.col("half")
    day_window = Window.partitionBy(*keys)
    bands = size_counts.groupBy(*keys, "band").agg(F.sum(count).alias("count"))
    preceding_count = F.sum(count).over(day_window.orderBy("band")) - count
    median_bands = bands.withColumn(
        "half", F.sum(count).over(day_window) / 2 - preceding_count
    ).filter(midpoint.between(0, count))

    cumulative_count = F.sum(count).over(
        Window.partitionBy(*keys, "band").orderBy("line_count")
    )
    ranked = size_counts.join(median_bands.drop("count"), [*keys, "band"]).withColumn(
        "through", cumulative_count
    )
    median_rows = ranked.filter(
        midpoint.between(F.col("through") - count, F.col("through"))
    )
    return median_rows.groupBy(*keys).agg(F.avg("line_count").alias("actual_lines"))
