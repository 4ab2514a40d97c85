"""Tests for the physical plans generated for large tables."""

import re

import pytest
from pyspark.sql import functions as F

from duewatch.jobs import JOBS
from duewatch.operators.freshness import branch_freshness
from duewatch.operators.partners import only_listed
from duewatch.scale.skew import HEAVY_ROWS_SETTING
from tests.support import get_physical_plan, written_plans


@pytest.fixture(scope="module")
def large_spark(spark):
    """Return a session with automatic broadcast joins disabled and a skew threshold that no key reaches."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HEAVY_ROWS_SETTING, str(10**9))
    return session


def delivery_scan_columns(plan):
    """Return the columns read by each scan of the deliveries table."""
    schemas = re.findall(
        r"deliveries\.parquet\]\n(?:.+\n)*?ReadSchema: struct<(.*)>", plan
    )
    return [re.findall(r"(\w+):", schema) for schema in schemas]


def test_daily_check_reads_three_columns_once_and_aggregates_before_shuffle(
    large_spark, awkward_dir
):
    plan = get_physical_plan(
        JOBS["late_partners"](large_spark, awkward_dir), "formatted"
    )
    assert delivery_scan_columns(plan) == [["partner_id", "tax_id", "file_date"]]
    assert "partial_max(file_date" in plan
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "consolidated_view",
        "sla_sensitivity",
        "daily_compliance",
        "late_episodes",
        "missing_delivery_days",
        "delivery_volume_rollup",
        "notice_response_time",
        "notice_coverage",
        "approx_active_partners",
        "approx_delay_quantiles",
    ],
)
def test_plan_scans_deliveries_once_and_prunes_file_name_column(
    large_spark, awkward_dir, name
):
    (columns,) = delivery_scan_columns(
        get_physical_plan(JOBS[name](large_spark, awkward_dir), "formatted")
    )
    assert "file_name" not in columns


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("volume_anomalies", 1),
        ("partner_monthly_scorecard", 1),
        ("notice_response_time", 1),
        ("unwarranted_notices", 1),
        ("notice_accuracy", 1),
        ("notice_effect", 1),
        ("notice_coverage", 1),
        ("retroactive_fulfilment", 2),
    ],
)
def test_skewed_partner_adds_no_extra_delivery_scans(
    strained_spark, awkward_dir, name, scans
):
    strained_spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    with written_plans() as plans:
        plans.append(get_physical_plan(JOBS[name](strained_spark, awkward_dir)))
    assert "".join(plans).count("deliveries.parquet]") == scans


def test_deduplication_aggregation_and_window_share_one_shuffle(
    large_spark, awkward_dir
):
    assert (
        get_physical_plan(JOBS["volume_anomalies"](large_spark, awkward_dir)).count(
            "Exchange"
        )
        == 1
    )


def test_date_filter_is_pushed_down_to_scan(large_spark, awkward_dir):
    plan = get_physical_plan(
        JOBS["late_episodes"](large_spark, awkward_dir), "formatted"
    )
    assert "LessThanOrEqual(file_date,2026-07-15)" in plan


def test_aqe_splits_skewed_join_for_partner_with_many_tax_ids(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    deliveries = session.range(50_000).select(
        F.when(F.col("id") < 1000, F.col("id")).otherwise(0).alias("partner_id"),
        *(
            F.col("id").alias(name)
            for name in ("tax_id", "invoice_date", "file_date", "line_count")
        ),
    )
    branches = only_listed(
        branch_freshness(deliveries), session.range(1000).toDF("partner_id")
    )
    assert len(branches.collect()) == 50_000
    assert "skew=true" in get_physical_plan(branches)
