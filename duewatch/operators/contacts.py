"""Registry maintenance: data quality checks, contact edits and grouping of related partners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.functions.columns import (
    all_matching_labels,
    first_matching_label,
    is_true,
    zero_if_null,
)
from duewatch.functions.text import (
    has_malformed_address,
    is_placeholder,
    is_valid_tax_id,
    mailbox,
    strip,
    extract_tax_root,
)
from duewatch.operators.partners import with_match_flag, distinct_partner_ids
from duewatch.scale.components import connected_components
from duewatch.scale.joins import salted_join
from duewatch.scale.skew import find_heavy_keys
from duewatch.scale.timeline import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from duewatch.sources.schemas import CONTACT_FIELDS, REGISTRY_SCHEMA


def find_registry_issues(registry: DataFrame) -> DataFrame:
    """Return one row per registry row and issue that would cause a duplicate, misnamed or misrouted notice."""
    duplicate_ids = registry.groupBy("partner_id").count().filter(F.col("count") > 1)
    flagged = with_match_flag(
        registry,
        duplicate_ids,
        "is_repeated",
        heavy=find_heavy_keys("partner_id", registry),
    )
    issue_conditions = {
        "repeated_id": F.col("is_repeated"),
        "no_name": ~is_true(strip("partner_name") != ""),
        "bad_tax_id": ~is_valid_tax_id("registry_tax_id"),
        "no_partner_contact": is_placeholder("email_partner"),
        "no_internal_contact": is_placeholder("email_internal"),
        "malformed_address": F.exists(F.array(*CONTACT_FIELDS), has_malformed_address),
    }
    return flagged.select(
        "registry_pos",
        "partner_id",
        F.explode(all_matching_labels(issue_conditions)).alias("problem"),
    )


def apply_edits(registry: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the latest edit to each contact field in the registry and add a `changed_fields` count.

    Edits are ordered by effective time, with ties broken by arrival order. The latest edit applies to
    all of the partner's rows, and a null value clears the field.
    """
    edit = F.struct("edited_at", "edit_id", "new_value")
    latest_edits = edits.groupBy("partner_id").agg(
        *(
            F.max(F.when(F.col("field_name") == field, edit)).alias(f"{field}_edit")
            for field in CONTACT_FIELDS
        )
    )
    updated_cols = {
        field: F.when(F.col(f"{field}_edit").isNull(), F.col(field)).otherwise(
            F.col(f"{field}_edit.new_value")
        )
        for field in CONTACT_FIELDS
    }
    changed_count = sum(
        (~value.eqNullSafe(F.col(field))).cast("int")
        for field, value in updated_cols.items()
    )
    joined = salted_join(
        registry,
        latest_edits,
        "partner_id",
        "left",
        find_heavy_keys("partner_id", registry),
    )
    return joined.withColumns({**updated_cols, "changed_fields": changed_count}).select(
        *REGISTRY_SCHEMA.names, "changed_fields"
    )


def unusable_edits(registry: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the distinct edits that reference an unknown contact field or unregistered partner, with a `reason`."""
    flagged = with_match_flag(
        edits, registry, "is_registered", heavy=find_heavy_keys("partner_id", edits)
    )
    reasons = {
        "unknown_field": ~is_true(F.col("field_name").isin(*CONTACT_FIELDS)),
        "unregistered_partner": ~F.col("is_registered"),
    }
    return (
        flagged.select(*edits.columns, first_matching_label(reasons).alias("reason"))
        .dropna(subset=["reason"])
        .distinct()
    )


def build_validity_periods(edits: DataFrame) -> DataFrame:
    """Build a versioned address history (SCD Type 2) for each partner and contact field.

    Edits with the same timestamp are deduplicated to the last to arrive, and no-op edits do not start a
    new version. `valid_to` is exclusive, and null for the current address.
    """
    keys = ["partner_id", "field_name"]
    edits = edits.filter(F.col("field_name").isin(*CONTACT_FIELDS))
    heavy_keys = find_heavy_keys("partner_id", edits)
    effective_edits = edits.groupBy(*keys, F.col("edited_at").alias("valid_from")).agg(
        F.max_by("new_value", "edit_id").alias("address")
    )
    previous_edit = max_before(F.struct("valid_from", "address"))
    changes = with_running_aggregates(
        effective_edits, keys, ["valid_from"], heavy_keys, previous=previous_edit
    ).filter(
        F.col("previous").isNull()
        | ~F.col("previous.address").eqNullSafe(F.col("address"))
    )
    periods = with_running_aggregates(
        changes,
        keys,
        ["valid_from"],
        heavy_keys,
        earlier=sum_before(F.lit(1)),
        valid_to=min_after("valid_from"),
    )
    version_no = (zero_if_null("earlier") + 1).cast("int").alias("version_no")
    return periods.select(*keys, version_no, "address", "valid_from", "valid_to")


def group_related_partners(registry: DataFrame) -> DataFrame:
    """Group partners into connected components linked by shared tax roots or external contacts.

    The group id is the minimum partner id in the group. Partners that share a value are each linked to the
    minimum id among them, so a value shared by n partners produces n edges instead of one per pair.
    """
    link_values = F.array(
        F.when(is_valid_tax_id("registry_tax_id"), extract_tax_root("registry_tax_id")),
        mailbox("email_partner"),
        mailbox("email_extra"),
    )
    links = registry.select(
        F.col("partner_id").alias("node"), F.explode(link_values).alias("link")
    ).dropna()
    min_nodes = links.groupBy("link").agg(F.min("node").alias("other"))
    edges = salted_join(
        links, min_nodes, "link", "inner", find_heavy_keys("link", links)
    ).select("node", "other")

    members = connected_components(edges).withColumnRenamed("node", "partner_id")
    groups = members.groupBy("component").agg(
        F.min("partner_id").alias("group_id"), F.count("*").alias("group_size")
    )
    partner_groups = salted_join(
        members, groups, "component", "inner", find_heavy_keys("component", members)
    )
    return (
        distinct_partner_ids(registry)
        .join(partner_groups, "partner_id", "left")
        .select(
            "partner_id",
            F.coalesce("group_id", "partner_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
