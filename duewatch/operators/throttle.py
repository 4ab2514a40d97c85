"""Throttle notices by enforcing a per-partner cooldown.

The rule is sequential: whether a notice is kept depends on the previous kept notice. However, at most
one notice is kept per cooldown period, so the kept set is small. It is computed first, and every notice
is then matched against it independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.operators.notices import get_partner_notices, with_partner_id
from duewatch.scale.joins import salted_join
from duewatch.scale.skew import MAX_HEAVY_KEYS, find_heavy_keys, is_heavy
from duewatch.scale.timeline import aggregate_as_of, min_after
from duewatch.sources.workspace import materialize, materialized


def _place() -> Column:
    return F.struct("created_at", "notice_id")


def throttle_notices(queue: DataFrame, rest_hours: int) -> DataFrame:
    """Return each notice with a `kept` flag and the id and sequence number of the kept notice that covers it.

    A partner's first notice is kept, as is any created at least `rest_hours` after the previous kept notice.
    """
    if rest_hours < 1:
        raise ValueError(f"rest_hours must be at least 1, got {rest_hours}")
    cooldown = F.make_dt_interval(hours=F.lit(rest_hours))
    notices = get_partner_notices(queue)
    heavy = find_heavy_keys(
        "partner_id", with_partner_id(queue).dropna(subset=["partner_id"])
    )

    # One task can scan a typical partner's notices. Skewed partners are first reduced to their kept notices.
    candidates = notices
    if heavy:
        is_skewed = (
            is_heavy("partner_id", heavy)
            if len(heavy) < MAX_HEAVY_KEYS
            else F.lit(True)
        )
        candidates = notices.filter(~is_skewed).unionByName(
            _throttle_by_pointer_jumping(notices.filter(is_skewed), cooldown, heavy)
        )
    sorted_notices = candidates.groupBy("partner_id").agg(
        F.sort_array(F.collect_list(_place())).alias("notices")
    )
    chains = sorted_notices.select(
        "partner_id", _throttle_sequentially(F.col("notices"), cooldown).alias("chain")
    )

    numbered = salted_join(notices, chains, "partner_id", "inner", heavy).withColumn(
        "reminder_no",
        F.size(F.filter("chain", lambda kept_notice: kept_notice <= _place())),
    )
    kept_id = F.element_at("chain", F.col("reminder_no"))["notice_id"]
    is_kept = kept_id == F.col("notice_id")
    return numbered.select(
        "notice_id",
        "partner_id",
        is_kept.alias("kept"),
        kept_id.alias("kept_notice_id"),
        "reminder_no",
    )


def _throttle_sequentially(notices: Column, rest: Column) -> Column:
    """Apply the cooldown `rest` to a time-ordered array of one partner's notices and return those kept."""

    def append_if_due(acc: Column, notice: Column) -> Column:
        cooldown_elapsed = (
            notice["created_at"] >= F.element_at(acc, -1)["created_at"] + rest
        )
        return F.when(cooldown_elapsed, F.concat(acc, F.array(notice))).otherwise(acc)

    return F.aggregate(notices, F.slice(notices, 1, 1), append_if_due)


@materialized
def _throttle_by_pointer_jumping(
    notices: DataFrame, rest: Column, heavy: Sequence
) -> DataFrame:
    """Return the kept notices without collecting all of a partner's notices in a single task.

    Each notice points to the first notice after its cooldown, so the kept notices form the pointer chain
    starting at the partner's first notice. Each iteration doubles both the jump length and the resolved
    part of the chain, so a year of 72-hour cooldowns takes seven iterations.
    """
    with_successor = aggregate_as_of(
        notices.withColumn("rested_at", F.col("created_at") + rest),
        notices,
        "partner_id",
        ("rested_at", "created_at"),
        heavy,
        ties_are_earlier=False,
        successor=min_after(_place()),
    )
    pointers = materialize(
        with_successor.select(
            "notice_id", F.col("successor.notice_id").alias("target")
        ).dropna()
    )
    kept_ids = (
        notices.groupBy("partner_id")
        .agg(F.min(_place())["notice_id"].alias("notice_id"))
        .select("notice_id")
    )
    while not pointers.isEmpty():
        ids_and_targets = F.explode(
            F.array_compact(F.array("notice_id", "target"))
        ).alias("notice_id")
        kept_ids = kept_ids.join(pointers, "notice_id", "left").select(ids_and_targets)
        one_hop = pointers.toDF("notice_id", "via")
        two_hops = salted_join(
            one_hop,
            pointers.toDF("via", "target"),
            "via",
            "inner",
            find_heavy_keys("via", one_hop),
        )
        pointers = materialize(two_hops.select("notice_id", "target"))
    return notices.join(kept_ids, "notice_id", "left_semi")
