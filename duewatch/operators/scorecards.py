"""Lateness as of the run date, aggregated by account owner and by internal analyst."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions.business_days import days_late
from duewatch.functions.text import mailbox, normalize_name
from duewatch.operators.freshness import partner_freshness
from duewatch.operators.lateness import is_overdue
from duewatch.operators.partners import deduplicate_registry, with_match_flag
from duewatch.params import RunParams
from duewatch.scale.joins import null_safe_join
from duewatch.scale.ranking import with_rank


def get_partner_status(
    registry: DataFrame, deliveries: DataFrame, exemptions: DataFrame, params: RunParams
) -> DataFrame:
    """Return one row per registered partner with its owner, analyst and `days_late` (null unless late)."""
    partners = deduplicate_registry(registry, "owner_name", "email_internal")
    partners = with_match_flag(
        partners.join(partner_freshness(deliveries), "partner_id", "left"),
        exemptions,
        "is_exempt",
    )
    is_late = is_overdue(params.cutoff) & ~F.col("is_exempt")
    return partners.select(
        "partner_id",
        normalize_name("owner_name").alias("owner_name"),
        mailbox("email_internal").alias("contact"),
        "is_exempt",
        "last_file_date",
        is_late.alias("is_late"),
        F.when(is_late, days_late("last_file_date", params.run_date)).alias(
            "days_late"
        ),
    )


def rank_owners(partner_status: DataFrame) -> DataFrame:
    """Aggregate partner counts per owner and rank owners by their share of late partners, highest first."""
    owners = partner_status.groupBy("owner_name").agg(
        F.count("*").alias("partners"),
        F.count_if("is_exempt").alias("exempt_count"),
        F.count_if(F.col("last_file_date").isNull()).alias("never_delivered"),
        F.count_if("is_late").alias("late_count"),
        F.max("days_late").alias("worst_days_late"),
    )
    owners = owners.withColumn("late_share", F.col("late_count") / F.col("partners"))
    ranked = with_rank(
        owners,
        "late_rank",
        by=["late_share"],
        descending=True,
        spread_by=["owner_name"],
    )
    return ranked.withColumn("late_rank", F.col("late_rank").cast("int"))


def build_analyst_digests(partner_status: DataFrame, top_n: int) -> DataFrame:
    """For each analyst with late partners, return their count, total days late and the `top_n` most overdue."""
    late = partner_status.filter("is_late")
    totals = late.groupBy("contact").agg(
        F.count("partner_id").alias("late_count"),
        F.sum("days_late").alias("total_days_late"),
    )
    # Spark pushes the row number limit below the shuffle, so each task shuffles only its top N rows
    # per analyst, even for an analyst with a very large number of partners.
    rank_window = Window.partitionBy("contact").orderBy(
        F.desc("days_late"), "partner_id"
    )
    most_overdue = late.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    sorted_partners = F.sort_array(F.collect_list(F.struct("place", "partner_id")))
    partner_lists = most_overdue.groupBy("contact").agg(
        sorted_partners["partner_id"].alias("worst_partners")
    )
    return null_safe_join(totals, partner_lists, ["contact"], "left")
