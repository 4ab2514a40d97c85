"""Test the skew-resistant operators against brute-force results and check that they distribute heavy keys."""

from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from duewatch.operators import replay
from duewatch.operators.quality import match_unknown_senders
from duewatch.scale.components import connected_components
from duewatch.scale.day_sets import build_day_spans
from duewatch.scale.joins import lookup_join, salted_join
from duewatch.scale.ranking import with_rank
from duewatch.scale.skew import find_heavy_keys, apply_with_single_shuffle
from duewatch.scale.timeline import aggregate_as_of, max_before, min_after, sum_before
from duewatch.sources.schemas import BIGINT, DATE, TEXT, TIMESTAMP, struct_of
from duewatch.sources.small_frames import create_literal_df
from duewatch.sources.tables import Tables
from tests.support import assert_same_rows, largest_partition_share, get_physical_plan

START = datetime(2026, 7, 1, 23, 55)


def test_heavy_keys_are_detected_by_sampling(spark):
    key = (
        F.when(F.col("id") % 3 == 0, -1)
        .when(F.col("id") % 3 == 1, F.col("id") % 1000)
        .alias("key")
    )
    assert set(find_heavy_keys("key", spark.range(1_000_000).select(key))) == {-1, None}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained_spark, how):
    keys = ["hot"] * 40 + [None] * 9 + ["absent"] * 9 + ["cold", "other"]
    df = create_literal_df(
        strained_spark,
        [(key, i % 5) for i, key in enumerate(keys)],
        struct_of(key=TEXT, a=BIGINT),
    )
    lookup_rows = [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)]
    lookup_df = create_literal_df(
        strained_spark, lookup_rows, struct_of(key=TEXT, b=BIGINT)
    )
    assert_same_rows(
        salted_join(df, lookup_df, "key", how, ["hot", None, "absent"]),
        df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_duplicate_rows(strained_spark):
    duplicates_df = strained_spark.range(0, 6400, numPartitions=64).select(
        F.floor(F.col("id") / 6400).alias("key")
    )
    lookup_df = strained_spark.range(10).toDF("key")
    assert largest_partition_share(duplicates_df.join(lookup_df, "key")) == 1
    assert (
        largest_partition_share(
            salted_join(duplicates_df, lookup_df, "key", "inner", [0])
        )
        < 0.5
    )


def test_lookup_join_broadcasts_only_within_row_limit(strained_spark):
    df = strained_spark.range(100).select((F.col("id") % 7).alias("key"))
    lookup_df = strained_spark.range(5).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    broadcast_df, shuffled_df = (
        lookup_join(df, lookup_df, "key", "left", max_rows) for max_rows in (5, 4)
    )
    assert "Broadcast" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffled_df)
    assert_same_rows(broadcast_df, shuffled_df)


def test_single_shuffle_distributes_heavy_key(strained_spark):
    key = F.when(F.col("id") < 900, 0).otherwise(F.col("id")).alias("key")
    df = strained_spark.range(1000).select(key, (F.col("id") % 300).alias("day"))
    counts_df = apply_with_single_shuffle(
        df, "key", [0], lambda subset_df: subset_df.groupBy("key", "day").count()
    )
    assert_same_rows(counts_df, df.groupBy("key", "day").count())
    assert largest_partition_share(counts_df) < 0.5


@pytest.mark.parametrize("heavy", [[], ["hot"]], ids=["whole", "sliced"])
@pytest.mark.parametrize("ties_are_earlier", [True, False])
def test_aggregate_as_of_matches_brute_force(strained_spark, heavy, ties_are_earlier):
    rng = Random(1)

    def make_random_rows(count, keys):
        return [
            (rng.choice(keys), START + timedelta(seconds=20 * rng.randrange(60)), i)
            for i in range(count)
        ]

    events, probes = make_random_rows(
        70, ["hot", "hot", "cold", None]
    ), make_random_rows(60, ["hot", "cold", "lonely"])
    events += [(key, ts, None) for key, ts, _ in make_random_rows(9, ["hot"])] + [
        ("hot", None, 99)
    ]
    expected = []
    for key, probe_ts, probe_id in probes:
        key_events = [
            (ts, value)
            for event_key, ts, value in events
            if event_key == key and None not in (ts, value)
        ]
        before = [
            value
            for ts, value in key_events
            if ts < probe_ts or (ts == probe_ts and ties_are_earlier)
        ]
        after = [
            value
            for ts, value in key_events
            if ts > probe_ts or (ts == probe_ts and not ties_are_earlier)
        ]
        total = sum(before) if before else None
        expected.append(
            (
                key,
                probe_ts,
                probe_id,
                max(before, default=None),
                total,
                min(after, default=None),
            )
        )

    result_df = aggregate_as_of(
        create_literal_df(
            strained_spark,
            probes,
            struct_of(key=TEXT, asked_at=TIMESTAMP, probe=BIGINT),
        ),
        create_literal_df(
            strained_spark, events, struct_of(key=TEXT, at=TIMESTAMP, value=BIGINT)
        ),
        "key",
        ("asked_at", "at"),
        heavy,
        ties_are_earlier=ties_are_earlier,
        greatest=max_before("value"),
        total=sum_before("value"),
        least=min_after("value"),
    )
    assert_same_rows(result_df, expected)


def test_aggregate_as_of_distributes_heavy_key(strained_spark):
    events = [("hot", START + timedelta(minutes=minute)) for minute in range(400)]
    df = create_literal_df(strained_spark, events, struct_of(key=TEXT, at=TIMESTAMP))
    assert (
        largest_partition_share(
            aggregate_as_of(
                df, df, "key", ("at", "at"), ["hot"], next=min_after("at")
            ).dropna()
        )
        < 0.5
    )


def test_aggregate_as_of_distributes_probes_with_same_date(strained_spark):
    probes = [("hot", START.date(), probe_id) for probe_id in range(400)]
    df = create_literal_df(
        strained_spark, probes, struct_of(key=TEXT, day=DATE, probe=BIGINT)
    )
    result_df = aggregate_as_of(
        df, df, "key", ("day", "day"), ["hot"], last=max_before("probe")
    ).filter("last = 399")
    assert result_df.count() == 400 and largest_partition_share(result_df) < 0.5


def test_placeholder_tax_ids_do_not_cause_join_explosion(spark):
    """A naive join yields 2.5 billion rows. Partners 25,000 to 49,999 have both placeholders; the last partner has neither."""
    count, row_id = 50_000, F.col("id")
    tax_id = (
        F.when(row_id < count, "0" * 14)
        .when(row_id < 2 * count, "9" * 14)
        .otherwise("1" * 14)
    )
    partner_id = F.concat(
        F.lit("P"), F.when(row_id < count, row_id).otherwise(row_id - count // 2)
    )
    df = spark.range(2 * count + 1)
    registry_df = df.select(
        row_id.alias("registry_pos"),
        partner_id.alias("partner_id"),
        tax_id.alias("registry_tax_id"),
    )
    constant_cols = (
        F.lit(1).alias(name) for name in ("invoice_date", "file_date", "line_count")
    )
    deliveries_df = df.select(
        (row_id % count).cast("string").alias("partner_id"),
        tax_id.alias("tax_id"),
        *constant_cols,
    )
    matches_df = (
        match_unknown_senders(deliveries_df, registry_df)
        .groupBy("suggested_id", "candidates")
        .count()
    )
    assert_same_rows(matches_df, [("P0", 75_000, count - 1), ("P0", 75_001, 1)])


@pytest.mark.parametrize("descending", [False, True])
def test_rank_handles_ties_across_range_partitions(strained_spark, descending):
    values = [5] * 120 + [None] * 10 + list(range(10)) * 4
    df = create_literal_df(
        strained_spark, list(enumerate(values)), struct_of(id=BIGINT, value=BIGINT)
    )
    sorted_values = sorted(
        (value for value in values if value is not None), reverse=descending
    ) + [None]
    expected = [
        (i, value, sorted_values.index(value) + 1) for i, value in enumerate(values)
    ]
    assert_same_rows(
        with_rank(df, "rank", ["value"], descending, spread_by=["id"]), expected
    )


def test_day_spans_link_days_within_and_across_bitmasks(spark):
    rng, epoch = Random(3), date(1970, 1, 1)
    offsets = {
        "dense": range(-70, 130),
        "sparse": rng.sample(range(-900, 900), 25),
        "single": [62],
    }
    days_by_key = {
        key: [epoch + timedelta(days=offset) for offset in sorted(values)]
        for key, values in offsets.items()
    }
    rows = [(key, day) for key, days in days_by_key.items() for day in days] * 2 + [
        (None, epoch),
        ("dense", None),
    ]
    spans_df = build_day_spans(
        create_literal_df(spark, rows, struct_of(key=TEXT, day=DATE)),
        "key",
        "day",
        "next_day",
    )
    assert_same_rows(
        spans_df,
        [
            (key, *span)
            for key, days in days_by_key.items()
            for span in zip(days, [*days[1:], None])
        ],
    )


def test_connected_components_on_chain_star_and_pair(strained_spark):
    chain = Random(2).sample(range(300), 300)
    star = range(1000, 1100)
    edges = [
        *zip(chain, chain[1:]),
        *((1050, leaf) for leaf in star),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    labels_df = connected_components(
        create_literal_df(strained_spark, edges, struct_of(node=BIGINT, other=BIGINT))
    )
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    assert sorted(nodes for _, nodes in components_df.collect()) == [
        sorted(chain),
        list(star),
        [2000, 2001],
    ]


def test_multi_pass_replay_matches_default_replay(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    checks_df = replay.get_replayable_runs(tables.runs)
    inputs = (
        checks_df,
        tables.deliveries,
        tables.registry,
        tables.exemptions,
        tables.skips,
        ["partner_id"],
    )
    assert_same_rows(
        replay.find_late_at_checks(*inputs, checks_per_pass=7),
        replay.find_late_at_checks(*inputs),
    )
