"""Resolve recipients, render notices and query the notice queue."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.clock import format_date
from duewatch.functions.text import (
    ADDRESS_SEPARATOR,
    MISSING_TEXT,
    clean_contact,
    is_placeholder,
    normalize_address,
    parse_recipients,
)
from duewatch.params import PRODUCTION_MODE, RunParams
from duewatch.scale.joins import lookup_join
from duewatch.sources.schemas import (
    BIGINT,
    DATE,
    NOTICE_CONTENT_SCHEMA,
    TEXT,
    struct_of,
)

# Email importance and templates for notices.
IMPORTANCE = "high"
SUBJECT_TEMPLATE = "Dados Pendentes - {name}"
BODY_TEMPLATE = (
    "Prezado(a),\n\n"
    "Identificamos que os dados de sell-out de {name} nao foram recebidos desde {last_file}.\n\n"
    "Solicitamos o envio retroativo dos dados referentes ao periodo de {start} a {end}.\n\n"
    "Caso ja tenha enviado, por favor desconsidere esta mensagem.\n\n"
    "Atenciosamente,\n"
    "Equipe de Inteligencia de Vendas"
)

COMPOSED_NOTICE = struct_of(
    NOTICE_CONTENT_SCHEMA,
    notice_id=TEXT,
    run_id=TEXT,
    registry_pos=BIGINT,
    tax_id=TEXT,
    period_start=DATE,
    period_end=DATE,
)


def with_recipients(registry_rows: DataFrame) -> DataFrame:
    """Add the notice recipients (`to_addr` and `cc_addr`) to each registry row.

    Notices go to the partner and CC the internal analyst, falling back to the analyst if the partner has
    no contact (`used_fallback`). The extra contact, if any, is always CC'd. The analyst's address is used
    even if it is missing or a placeholder; `contact_problem` flags those rows.
    """
    no_partner_contact = is_placeholder("email_partner")
    analyst_email = clean_contact("email_internal")
    analyst_cc = F.when(~no_partner_contact & (analyst_email != ""), analyst_email)
    extra_cc = F.when(~is_placeholder("email_extra"), clean_contact("email_extra"))
    return registry_rows.withColumns(
        {
            "to_addr": F.when(no_partner_contact, analyst_email).otherwise(
                clean_contact("email_partner")
            ),
            "cc_addr": F.concat_ws(ADDRESS_SEPARATOR, analyst_cc, extra_cc),
            "used_fallback": no_partner_contact,
            "contact_problem": is_placeholder("email_internal"),
        }
    )


def compose(late_units: DataFrame, params: RunParams) -> DataFrame:
    """Build one notice per late unit, requesting data from the day after its latest file through the run date.

    Only production mode addresses the real contacts. Otherwise every notice goes to the test address
    with no CC, and the real contacts appear only in `meta`.
    """
    is_production = params.send_mode == PRODUCTION_MODE
    period_start = F.date_add("last_file_date", 1)
    period_end = F.lit(params.run_date)
    template_values = {
        "name": F.coalesce("partner_name", F.lit(MISSING_TEXT)),
        "last_file": format_date("last_file_date"),
        "start": format_date(period_start),
        "end": format_date(period_end),
    }
    meta = F.struct(
        "partner_id",
        F.col("to_addr").alias("original_to"),
        F.col("cc_addr").alias("original_cc"),
        F.lit(params.send_mode).alias("send_mode"),
        "days_late",
    )
    return with_recipients(late_units).select(
        (F.col("to_addr") if is_production else F.lit(params.test_email)).alias(
            "to_addr"
        ),
        (F.col("cc_addr") if is_production else F.lit("")).alias("cc_addr"),
        _render_template(SUBJECT_TEMPLATE, template_values).alias("subject"),
        _render_template(BODY_TEMPLATE, template_values).alias("body"),
        F.lit(IMPORTANCE).alias("importance"),
        meta.alias("meta"),
        F.concat_ws("/", F.lit(params.run_id), "registry_pos", "tax_id").alias(
            "notice_id"
        ),
        F.lit(params.run_id).alias("run_id"),
        "registry_pos",
        "tax_id",
        period_start.alias("period_start"),
        period_end.alias("period_end"),
    )


def _render_template(template: str, values: dict[str, Column]) -> Column:
    parts = []
    for text, field_name, _, _ in Formatter().parse(template):
        parts += [F.lit(text), values[field_name]] if field_name else [F.lit(text)]
    return F.concat(*parts)


def with_partner_id(queue: DataFrame) -> DataFrame:
    """Add `meta.partner_id` to the queue as a top-level column."""
    return queue.withColumn("partner_id", F.col("meta.partner_id"))


def deduplicate_notices(queue: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on `notice_id`, returning the id and the given columns, which may include `partner_id`.

    The result is partitioned by `notice_id`, so a downstream join on that key can reuse the partitioning.
    """
    return (
        with_partner_id(queue)
        .select("notice_id", *columns)
        .dropDuplicates(["notice_id"])
    )


def get_partner_notices(queue: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated notices that have a partner, with `partner_id`, `created_at` and the given columns."""
    return deduplicate_notices(
        queue.filter(F.col("meta.partner_id").isNotNull()),
        "partner_id",
        "created_at",
        *columns,
    )


def get_first_notice_per_run(queue: DataFrame) -> DataFrame:
    """Return each run's earliest notice, without its metadata, and the run's notice count."""
    message = F.struct(
        "notice_id", "to_addr", "cc_addr", "subject", "body", "importance"
    )
    # Aggregate separately: combining the distinct count with `min_by` would shuffle every notice body.
    first_notices = queue.groupBy("run_id").agg(
        F.min_by(message, F.struct("created_at", "notice_id")).alias("first")
    )
    counts = queue.groupBy("run_id").agg(
        F.count_distinct("notice_id").alias("notice_count")
    )
    return first_notices.join(counts, "run_id").select(
        "run_id", "first.*", "notice_count"
    )


def find_misrouted_test_notices(queue: DataFrame, runs: DataFrame) -> DataFrame:
    """Return notices from non-production runs that have recipients other than the run's test address."""
    test_runs = runs.filter(~F.col("send_mode").eqNullSafe(PRODUCTION_MODE))
    other_recipients = F.array_except(
        parse_recipients("to_addr", "cc_addr"), F.array(normalize_address("test_email"))
    )
    notices = lookup_join(queue, test_runs, "run_id", "inner").select(
        "notice_id",
        "run_id",
        "send_mode",
        F.sort_array(other_recipients).alias("leaked_to"),
    )
    return notices.filter(F.size("leaked_to") > 0).distinct()
