"""Explicit schemas for the input tables. Types are never inferred, so IDs keep their leading zeros."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def struct_of(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by a nullable field for each keyword argument."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


CONTACT_FIELDS = ("email_partner", "email_internal", "email_extra")

REGISTRY_SCHEMA = struct_of(
    registry_pos=BIGINT,
    owner_name=TEXT,
    partner_id=TEXT,
    partner_name=TEXT,
    registry_tax_id=TEXT,
    base_code=TEXT,
    source_key=TEXT,
    is_complete=TEXT,
    email_partner=TEXT,
    email_internal=TEXT,
    email_extra=TEXT,
)

# Metadata for a received file. The deliveries table adds the row's load timestamp.
RECEIVED_FILE_SCHEMA = struct_of(
    partner_id=TEXT,
    tax_id=TEXT,
    invoice_date=DATE,
    file_date=DATE,
    line_count=INT,
    file_name=TEXT,
)
DELIVERIES_SCHEMA = struct_of(RECEIVED_FILE_SCHEMA, loaded_at=TIMESTAMP)

NOTICE_META_SCHEMA = struct_of(
    partner_id=TEXT, original_to=TEXT, original_cc=TEXT, send_mode=TEXT, days_late=INT
)
NOTICE_CONTENT_SCHEMA = struct_of(
    to_addr=TEXT,
    cc_addr=TEXT,
    subject=TEXT,
    body=TEXT,
    importance=TEXT,
    meta=NOTICE_META_SCHEMA,
)

AUDIT_ENTRY_SCHEMA = struct_of(
    partner_id=TEXT,
    to_addr=TEXT,
    cc_addr=TEXT,
    subject=TEXT,
    status=TEXT,
    logged_at=TIMESTAMP,
)

TABLE_SCHEMAS = {
    "partner_registry": REGISTRY_SCHEMA,
    "deliveries": DELIVERIES_SCHEMA,
    "delivery_csv_lines": struct_of(line_id=BIGINT, export_file=TEXT, raw_line=TEXT),
    "sla_exemptions": struct_of(partner_id=TEXT, agreed_days=INT, reason=TEXT),
    "run_skips": struct_of(run_date=DATE, partner_id=TEXT, reason=TEXT),
    "contact_edits": struct_of(
        edit_id=BIGINT,
        partner_id=TEXT,
        edited_at=TIMESTAMP,
        field_name=TEXT,
        new_value=TEXT,
    ),
    "notice_queue": struct_of(
        struct_of(notice_id=BIGINT, run_id=BIGINT, created_at=TIMESTAMP),
        NOTICE_CONTENT_SCHEMA,
    ),
    "dispatch_responses": struct_of(
        response_id=BIGINT,
        notice_id=BIGINT,
        responded_at=TIMESTAMP,
        http_status=INT,
        error_text=TEXT,
        elapsed_ms=INT,
    ),
    "payload_files": struct_of(file_id=BIGINT, run_id=BIGINT, file_text=TEXT),
    "audit_logs": struct_of(
        log_id=BIGINT,
        executed_at=TIMESTAMP,
        run_mode=TEXT,
        total_payloads=INT,
        sent_count=INT,
        error_count=INT,
        details=ArrayType(AUDIT_ENTRY_SCHEMA),
    ),
    "sla_runs": struct_of(
        run_id=BIGINT,
        run_date=DATE,
        started_at=TIMESTAMP,
        sla_days=INT,
        send_mode=TEXT,
        test_email=TEXT,
        simulate=BOOLEAN,
    ),
    "holiday_calendar": struct_of(holiday_date=DATE, holiday_name=TEXT),
}


def resolve_column_names(
    source_columns: Sequence[str],
    required: Sequence[str],
    mapping: Mapping[str, str] | None,
    source: str,
) -> list[str]:
    """Resolve source columns to canonical names via `mapping`, ignoring case. Unmapped names are lowercased.

    Raises:
        ValueError: if a required column is missing or duplicated after mapping.
    """
    canonical_names = {
        source_name.lower(): name for source_name, name in (mapping or {}).items()
    }
    names = [canonical_names.get(name.lower(), name.lower()) for name in source_columns]
    display_names = {
        name: f"{source_name} ({name})" for source_name, name in (mapping or {}).items()
    }
    if missing := [
        display_names.get(name, name) for name in required if name not in names
    ]:
        raise ValueError(f"{source} lacks the required columns: {', '.join(missing)}")
    if duplicates := [name for name in required if names.count(name) > 1]:
        raise ValueError(f"{source} repeats the columns: {', '.join(duplicates)}")
    return names
