"""Data quality checks for the deliveries and the registry, and maintenance of registry contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch.operators import contacts, notices, quality
from duewatch.sources.schemas import CONTACT_FIELDS
from duewatch.sources.store import BatchTable
from duewatch.sources.tables import Tables
from duewatch.sources.workspace import resolve_work_dir


def delivery_quality_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate deliveries against eight rules, quarantine the invalid rows and count failures by rule."""
    tables = Tables(spark, data_dir)
    deliveries = tables.deliveries
    path = f"{resolve_work_dir(spark, work_dir)}/delivery_quarantine"
    quarantine = BatchTable(spark, path, quality.QUARANTINED_DELIVERY)
    invalid_deliveries = quarantine.write(
        quality.find_invalid_deliveries(deliveries, tables.registry), "latest"
    )
    return quality.count_failures_by_rule(invalid_deliveries, deliveries.count())


def file_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files whose names do not match the partner's base code and the landing date."""
    tables = Tables(spark, data_dir)
    return quality.find_misnamed_files(tables.deliveries, tables.registry)


def tax_id_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unregistered tax ids in partners' deliveries. The SLA check evaluates each one separately."""
    tables = Tables(spark, data_dir)
    return quality.find_tax_id_mismatches(tables.deliveries, tables.registry)


def unregistered_sender_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unknown sender id to the most likely registered partner."""
    tables = Tables(spark, data_dir)
    return quality.match_unknown_senders(tables.deliveries, tables.registry)


def registry_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the issues in each registry row: duplicate id, missing name, invalid tax id or invalid contacts."""
    return contacts.find_registry_issues(Tables(spark, data_dir).registry)


def recipient_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notice recipients for each registry row, and whether the fallback contact is valid."""
    routed = notices.with_recipients(Tables(spark, data_dir).registry)
    return routed.select(
        "registry_pos",
        "partner_id",
        "to_addr",
        "cc_addr",
        "used_fallback",
        "contact_problem",
    )


def registry_contact_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the registry with the reported contact edits applied, and quarantine the invalid edits."""
    tables = Tables(spark, data_dir)
    folder = resolve_work_dir(spark, work_dir)
    registry, edits = tables.registry, tables.edits
    invalid_edits = contacts.unusable_edits(registry, edits)
    BatchTable(spark, f"{folder}/unusable_edits", invalid_edits.schema).write(
        invalid_edits, "latest"
    )
    updated = contacts.apply_edits(registry, edits)
    merged = BatchTable(spark, f"{folder}/merged_registry", updated.schema).write(
        updated, "latest"
    )
    return merged.select(
        "registry_pos", "partner_id", *CONTACT_FIELDS, "changed_fields"
    )


def contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validity periods of each address (SCD Type 2) from the reported contact edits."""
    return contacts.build_validity_periods(Tables(spark, data_dir).edits)


def partner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group partners into connected components, linked by shared tax id roots or external contacts."""
    return contacts.group_related_partners(Tables(spark, data_dir).registry)
