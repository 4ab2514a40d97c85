"""Data quality checks that validate the delivery table against its data contract and the registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from duewatch.functions.clock import to_date
from duewatch.functions.columns import (
    all_matching_labels,
    first_matching_label,
    is_true,
    zero_if_null,
)
from duewatch.functions.text import (
    is_valid_tax_id,
    normalize_tax_id,
    strip,
    extract_tax_root,
)
from duewatch.operators.freshness import BRANCH_KEYS, branch_freshness
from duewatch.operators.partners import (
    deduplicate_registry,
    with_match_flag,
    only_listed,
    without_listed,
)
from duewatch.scale.joins import salted_join
from duewatch.scale.skew import find_heavy_keys, apply_with_single_shuffle
from duewatch.sources.schemas import BIGINT, DELIVERIES_SCHEMA, TEXT, struct_of
from duewatch.sources.workspace import materialize

REPEATED_ROW = "repeated_row"
QUARANTINED_DELIVERY = struct_of(
    DELIVERIES_SCHEMA, broken_rules=ArrayType(TEXT), copies=BIGINT
)

# A tax id shared by more partners than this is a placeholder; its partners are counted by group, not individually.
MAX_TAX_ID_HOLDERS = 4


def _row_rules() -> dict[str, Column]:
    """Map each rule name to its failure condition. Deliveries must have an `is_registered` column."""
    return {
        "no_partner": F.col("partner_id").isNull(),
        "unregistered": F.col("partner_id").isNotNull() & ~F.col("is_registered"),
        "bad_tax_id": ~is_valid_tax_id("tax_id"),
        "no_file_date": F.col("file_date").isNull(),
        "future_file_date": F.col("file_date") > to_date("loaded_at"),
        "invoice_after_file": F.col("invoice_date") > F.col("file_date"),
        "bad_line_count": ~is_true(F.col("line_count") >= 0),
    }


def find_invalid_deliveries(deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """Return deliveries that fail validation, with their `broken_rules` and occurrence count in `copies`.

    The first occurrence of a duplicated row is validated normally; the rest also fail 'repeated_row'.
    """

    def deduplicate_and_flag(df: DataFrame) -> DataFrame:
        return with_match_flag(
            df.groupBy(*DELIVERIES_SCHEMA.names).count(),
            registry,
            "is_registered",
            heavy=heavy_keys,
        )

    heavy_keys = find_heavy_keys("partner_id", deliveries)
    flagged = apply_with_single_shuffle(
        deliveries, "partner_id", heavy_keys, deduplicate_and_flag
    )
    validated = flagged.withColumn("rules", all_matching_labels(_row_rules()))
    first_occurrence = F.struct(
        F.col("rules").alias("broken_rules"), F.lit(1).cast("long").alias("copies")
    )
    duplicates = F.struct(
        F.array_append("rules", REPEATED_ROW).alias("broken_rules"),
        (F.col("count") - 1).alias("copies"),
    )
    results = validated.select(
        *DELIVERIES_SCHEMA.names, F.inline(F.array(first_occurrence, duplicates))
    )
    return results.filter((F.size("broken_rules") > 0) & (F.col("copies") > 0))


def count_failures_by_rule(invalid_deliveries: DataFrame, total_rows: int) -> DataFrame:
    """Return each rule's failure count and share of `total_rows`, given the output of `find_invalid_deliveries`."""
    failure_counts = (
        zero_if_null(
            F.sum(F.when(F.array_contains("broken_rules", rule), F.col("copies")))
        ).alias(rule)
        for rule in (*_row_rules(), REPEATED_ROW)
    )
    failures_by_rule = invalid_deliveries.agg(*failure_counts).unpivot(
        [], None, "rule_name", "failed_rows"
    )
    return failures_by_rule.withColumn(
        "failed_share", F.try_divide("failed_rows", F.lit(total_rows))
    )


def find_misnamed_files(deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """Return registered partners' files that are not named `{base_code}_{yyyyMMdd}.csv` or `..._{number}.csv`."""
    base_codes = deduplicate_registry(registry, "base_code").dropna()
    files = deliveries.select("partner_id", "file_date", "file_name").dropna(
        subset=["partner_id", "file_date"]
    )
    registered_files = salted_join(
        files, base_codes, "partner_id", "inner", find_heavy_keys("partner_id", files)
    )

    stem = F.concat("base_code", F.lit("_"), F.date_format("file_date", "yyyyMMdd"))
    suffix = F.substr("file_name", F.length(stem) + 1)
    is_valid_name = F.col("file_name").startswith(stem) & suffix.rlike(
        r"\A(_[0-9]+)?\.csv\z"
    )
    expected_name = F.concat(stem, F.lit(".csv")).alias("expected_name")
    return registered_files.filter(~is_true(is_valid_name)).select(
        *files.columns, expected_name
    )


def find_tax_id_mismatches(deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """Return registered partners' branches whose tax id matches none of the partner's registry entries.

    `kind` is 'missing', 'format' (same number, different formatting), 'branch' (same company)
    or 'other'.
    """
    match_keys = {
        "number": normalize_tax_id("tax_id"),
        "company": extract_tax_root(normalize_tax_id("tax_id")),
    }
    known_ids = registry.select("partner_id", F.col("registry_tax_id").alias("tax_id"))
    # Use a flag because Spark may push an anti join below the aggregation and apply it to every delivery.
    branches = with_match_flag(
        branch_freshness(deliveries), known_ids, "is_known", on=BRANCH_KEYS
    )
    branches = only_listed(branches.filter(~F.col("is_known")), registry).withColumns(
        match_keys
    )
    for key in match_keys:
        branches = with_match_flag(
            branches,
            known_ids.withColumns(match_keys),
            f"same_{key}",
            on=["partner_id", key],
        )
    kinds = {
        "missing": F.col("tax_id").isNull(),
        "format": F.col("same_number"),
        "branch": F.col("same_company"),
    }
    return branches.select(
        *BRANCH_KEYS,
        first_matching_label(kinds, "other").alias("kind"),
        "row_count",
        "last_file_date",
    )


def match_unknown_senders(deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """Suggest the most likely registered partner for each sender id that is not in the registry.

    Senders are matched by id, ignoring case and surrounding whitespace, with tax id as a fallback.
    If there are several `candidates`, the first in registry order is suggested.
    """
    branches = branch_freshness(deliveries.filter(F.col("partner_id").isNotNull()))
    unregistered = materialize(
        without_listed(branches, registry).select(
            F.col("partner_id").alias("sender_id"), "tax_id", "row_count"
        )
    )
    senders = unregistered.groupBy("sender_id").agg(
        F.sum("row_count").alias("row_count")
    )
    id_lookup = _candidates_by_key(
        registry.withColumn("loose_id", F.upper(strip("partner_id"))), "loose_id"
    )
    matched = (
        senders.join(_candidates_by_tax_id(unregistered, registry), "sender_id", "left")
        .withColumn("loose_id", F.upper(strip("sender_id")))
        .join(
            id_lookup.select(
                "loose_id", F.struct("suggested_id", "candidates").alias("by_id")
            ),
            "loose_id",
            "left",
        )
    )
    match_rules = {
        "id": F.col("by_id").isNotNull(),
        "tax_id": F.col("by_tax_id").isNotNull(),
    }
    best_match = F.coalesce("by_id", "by_tax_id")
    return matched.select(
        "sender_id",
        "row_count",
        first_matching_label(match_rules, "none").alias("matched_by"),
        best_match["suggested_id"].alias("suggested_id"),
        zero_if_null(best_match["candidates"]).alias("candidates"),
    )


def _candidates_by_key(registry: DataFrame, key: str) -> DataFrame:
    """Return the distinct partner count and the first partner in registry order for each value of `key`."""
    return registry.groupBy(key).agg(
        F.min("registry_pos").alias("first_pos"),
        F.min_by("partner_id", "registry_pos").alias("suggested_id"),
        F.count_distinct("partner_id").alias("candidates"),
    )


def _candidates_by_tax_id(unregistered: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the partners registered under any of each sender's tax ids, and suggest the first in registry order.

    Placeholder tax ids can be shared by many senders and partners, so joining on them directly would cause a
    row explosion. Instead, both sides are grouped by their set of placeholders and only the groups are joined.
    Other tax ids have few partners, which are joined directly and counted unless already matched by a placeholder.
    """
    valid_registry = registry.filter(
        is_valid_tax_id("registry_tax_id")
    ).withColumnRenamed("registry_tax_id", "tax_id")
    tax_ids = materialize(
        _candidates_by_key(valid_registry, "tax_id").withColumn(
            "is_filler", F.col("candidates") > MAX_TAX_ID_HOLDERS
        )
    )

    def skew_join(
        df: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
    ) -> DataFrame:
        return salted_join(df, lookup, keys, how, find_heavy_keys(keys[0], df))

    sender_tax_ids = materialize(skew_join(unregistered, tax_ids, "tax_id"))
    partner_tax_ids = materialize(
        skew_join(
            valid_registry.select("tax_id", "partner_id"), tax_ids, "tax_id"
        ).distinct()
    )
    senders, sender_sets = _build_placeholder_tax_id_sets(
        sender_tax_ids, "sender_id", "sender_set"
    )
    partners, partner_sets = _build_placeholder_tax_id_sets(
        partner_tax_ids, "partner_id", "partner_set"
    )
    set_matches = materialize(
        sender_sets.drop("members")
        .join(partner_sets, "tax_id")
        .drop("tax_id")
        .distinct()
    )
    placeholder_counts = set_matches.groupBy("sender_set").agg(
        F.sum("members").alias("by_filler")
    )

    direct_partners = skew_join(
        partner_tax_ids.filter("not is_filler").select("partner_id", "tax_id"),
        partners,
        "partner_id",
    )
    direct_senders = skew_join(
        sender_tax_ids.filter("not is_filler").select("sender_id", "tax_id"),
        senders,
        "sender_id",
    )
    direct_matches = materialize(
        skew_join(direct_senders, direct_partners.drop("suggested_id"), "tax_id")
    )
    extra_matches = skew_join(
        direct_matches, set_matches, "sender_set", "partner_set", how="left_anti"
    )
    extra_counts = extra_matches.groupBy("sender_id").agg(
        F.count_distinct("partner_id").alias("further")
    )

    counts = skew_join(senders, placeholder_counts, "sender_set", how="left").join(
        extra_counts, "sender_id", "left"
    )
    candidate_count = (zero_if_null("by_filler") + zero_if_null("further")).alias(
        "candidates"
    )
    return counts.select(
        "sender_id", F.struct("suggested_id", candidate_count).alias("by_tax_id")
    )


def _build_placeholder_tax_id_sets(
    tax_ids: DataFrame, owner_col: str, set_id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Group owners (senders or partners) by their set of placeholder tax ids.

    Return two DataFrames: one row per owner with the hash of its set in `set_id_col`, and one row per
    set and tax id with the set's owner count in `members`.
    """
    owners = tax_ids.groupBy(owner_col).agg(
        F.sort_array(F.collect_list(F.when(F.col("is_filler"), F.col("tax_id")))).alias(
            "fillers"
        ),
        F.min_by("suggested_id", "first_pos").alias("suggested_id"),
    )
    owners = materialize(
        owners.withColumn(set_id_col, F.md5(F.array_join("fillers", "")))
    )
    placeholder_sets = owners.groupBy(set_id_col, "fillers").agg(
        F.count("*").alias("members")
    )
    return owners.drop("fillers"), placeholder_sets.select(
        set_id_col, "members", F.explode("fillers").alias("tax_id")
    )
