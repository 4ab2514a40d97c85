"""Tests for the optimizations that limit task size and shuffling on large tables."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from duewatch.jobs import JOBS
from duewatch.operators.follow_up import find_late_partner_days
from duewatch.operators.freshness import branch_freshness
from duewatch.operators.partners import only_listed, without_listed
from duewatch.scale import joins
from duewatch.scale.skew import HEAVY_ROWS_SETTING, TASK_ROWS_SETTING
from duewatch.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    july_at,
    delivery,
    july,
    largest_partition_share,
    make_notice,
    get_physical_plan,
    make_registry_rows,
    write_tables,
    written_plans,
)

TASKS = 20
MAY_4 = date(2026, 5, 4)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a skewed dataset of 2,000 deliveries, 20% of which share one partner and date."""
    partners = [f"P{i}" for i in range(200)]
    rows = [
        delivery(
            partner,
            MAY_4 + timedelta(7 * week + i % 5),
            file_name=f"week {week}",
            line_count=1,
        )
        for i, partner in enumerate(partners)
        for week in range(8)
    ]
    rows += [
        delivery("P0", MAY_4, file_name=f"part {part}", line_count=1)
        for part in range(400)
    ]
    lines = [
        f"{partner},,,2026-07-01,2,week {week}"
        for week, partner in enumerate(partners[:16])
    ]
    return write_tables(
        tmp_path_factory.mktemp("large"),
        deliveries=rows,
        partner_registry=make_registry_rows(*partners),
        notice_queue=[
            make_notice(partner, i, july_at(1)) for i, partner in enumerate(partners)
        ],
        delivery_csv_lines=[
            {"line_id": id_, "export_file": "e", "raw_line": line}
            for id_, line in enumerate(lines)
        ],
    )


@pytest.fixture(scope="module", params=[10**9, 100], ids=["even", "heavy"])
def small_tasks(spark, request):
    """Return a session that splits the deliveries into `TASKS` tasks, with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.conf.set(HEAVY_ROWS_SETTING, str(request.param))
    session.conf.set(TASK_ROWS_SETTING, str(2000 // TASKS))
    return session


def plan_nodes_before(plan, operator, scan_pattern):
    """Return the plan text between each matching file scan and its nearest downstream `operator`."""
    return [
        plan[: match.start()].rpartition(operator)[2]
        for match in re.finditer(f"FileScan.*{scan_pattern}", plan)
    ]


def test_late_partner_days_use_more_partitions_than_session_default(
    small_tasks, data_dir
):
    tables = Tables(small_tasks, data_dir)
    late_days_df = find_late_partner_days(
        tables.deliveries, tables.registry, tables.exemptions, MAY_4, july(10), 3
    )
    assert largest_partition_share(late_days_df) < 3 / TASKS
    assert_matches_sql(
        JOBS["notice_effect"](small_tasks, data_dir), JOBS["notice_effect"], data_dir
    )


@pytest.mark.parametrize("choose", [only_listed, without_listed])
def test_registry_join_runs_after_delivery_aggregation(spark, data_dir, choose):
    tables = Tables(spark, data_dir)
    plan = get_physical_plan(
        choose(branch_freshness(tables.deliveries), tables.registry)
    )
    (nodes,) = plan_nodes_before(plan, "partial_max", "file_date")
    assert "Join" not in nodes


def test_export_merge_filters_stored_files_before_shuffle(small_tasks, data_dir):
    with written_plans() as plans:
        merged = JOBS["delivery_export_merge"](small_tasks, data_dir)
    first_commit = "current_files/commit=0000000001"
    subplans = [
        nodes
        for plan in (*plans, get_physical_plan(merged))
        for nodes in plan_nodes_before(plan, " Exchange", first_commit)
    ]
    assert subplans and all("BroadcastHashJoin" in nodes for nodes in subplans)
    assert_matches_sql(merged, JOBS["delivery_export_merge"], data_dir)


@pytest.mark.parametrize(("max_words", "most_touched"), [(1000, 1000), (1, 10_001)])
def test_key_split_has_no_false_negatives_even_with_saturated_filter(
    small_tasks, monkeypatch, max_words, most_touched
):
    monkeypatch.setattr(joins, "_MAX_FILTER_WORDS", max_words)
    df = small_tasks.range(-1, 10_000).select(F.nullif("id", F.lit(-1)).alias("key"))
    is_match = F.col("key").isNull() | (F.col("key") % 25 == 0)
    candidate_df, unmatched_df = joins.split_by_key_membership(
        df, df.filter(is_match).select(F.col("key").cast("int")), ["key"]
    )
    assert unmatched_df.filter(is_match).isEmpty()
    assert candidate_df.count() <= most_touched
    assert_same_rows(candidate_df.union(unmatched_df), df)


def test_late_risk_aggregates_weeks_in_small_tasks_without_extra_shuffle(
    spark, small_tasks, data_dir
):
    with written_plans() as plans:
        risks = JOBS["late_risk_model"](small_tasks, data_dir)
    last_shuffle = re.search(r"Exchange hashpartitioning\((.*?)\)", plans[0])[1]
    assert re.fullmatch(rf"partner_id#\d+, {TASKS}", last_shuffle)
    assert_same_rows(risks, JOBS["late_risk_model"](spark, data_dir))


def test_timeline_sort_partitions_scale_with_event_count(small_tasks, data_dir):
    with written_plans() as plans:
        unwarranted = JOBS["unwarranted_notices"](small_tasks, data_dir)
    (nodes,) = plan_nodes_before(
        "".join([*plans, get_physical_plan(unwarranted)]),
        "Window",
        r"deliveries\.parquet",
    )
    assert re.search(r"Exchange hashpartitioning\(.*?(\d+)\)", nodes)[1] == str(TASKS)
    assert_matches_sql(unwarranted, JOBS["unwarranted_notices"], data_dir)


def test_tax_id_mismatches_aggregates_by_branch_before_join(spark, data_dir):
    (nodes,) = plan_nodes_before(
        get_physical_plan(JOBS["tax_id_mismatches"](spark, data_dir)),
        "partial_max",
        "file_date",
    )
    assert "Join" not in nodes
