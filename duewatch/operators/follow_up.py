"""Check notices against partner history: whether each was warranted, correctly addressed and followed by a delivery.

Deliveries are aggregated across a partner's tax ids, and notices without a partner id are excluded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions.business_days import (
    add_weekdays,
    count_business_days,
    days_late,
    is_business_day,
    subtract_weekdays,
)
from duewatch.functions.clock import to_date, hours_between
from duewatch.functions.columns import first_matching_label, is_true
from duewatch.functions.text import mailbox, normalize_address, parse_recipients
from duewatch.operators.dispatch import succeeded
from duewatch.operators.freshness import get_latest_load_times
from duewatch.operators.lateness import is_overdue
from duewatch.operators.notices import get_partner_notices, with_partner_id
from duewatch.operators.partners import (
    deduplicate_registry,
    with_match_flag,
    filter_monitored,
)
from duewatch.params import TEST_MODE
from duewatch.scale.joins import salted_join
from duewatch.scale.skew import (
    aggregate_daily_totals,
    find_heavy_keys,
    estimate_num_partitions,
    apply_with_single_shuffle,
)
from duewatch.scale.timeline import aggregate_as_of, max_before, min_after
from duewatch.sources.schemas import CONTACT_FIELDS


def _find_skewed_partners(queue: DataFrame, *other_dfs: DataFrame) -> list:
    return find_heavy_keys(
        "partner_id",
        *(
            df.dropna(subset=["partner_id"])
            for df in (with_partner_id(queue), *other_dfs)
        ),
    )


def compute_response_times(
    queue: DataFrame, deliveries: DataFrame, sla_days: int
) -> DataFrame:
    """Return the partner's next load time after each notice, the wait in hours and whether it met the SLA."""
    with_next_load = aggregate_as_of(
        get_partner_notices(queue),
        deliveries,
        "partner_id",
        ("created_at", "loaded_at"),
        _find_skewed_partners(queue, deliveries),
        next_loaded_at=min_after("loaded_at"),
    )
    deadline = (
        add_weekdays(to_date("created_at"), sla_days)
        if sla_days
        else to_date("created_at")
    )
    return with_next_load.select(
        "notice_id",
        "partner_id",
        "next_loaded_at",
        hours_between("created_at", "next_loaded_at").alias("wait_hours"),
        is_true(to_date("next_loaded_at") <= deadline).alias("answered_in_time"),
    )


def compute_fulfilment(queue: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count the weekdays in each notice's requested period that have invoices loaded after the notice.

    The period runs from the day after the latest file date known at notice creation through the notice
    date. Notices without such a period are excluded.
    """
    heavy_keys = _find_skewed_partners(queue, deliveries)
    notices = aggregate_as_of(
        get_partner_notices(queue),
        deliveries,
        "partner_id",
        ("created_at", "loaded_at"),
        heavy_keys,
        last_file_date=max_before("file_date"),
    )
    period_cols = {
        "period_start": F.date_add("last_file_date", 1),
        "period_end": to_date("created_at"),
    }
    requested_periods = notices.withColumns(period_cols).filter(
        F.col("period_start") <= F.col("period_end")
    )

    weekday_invoices = deliveries.filter(is_business_day("invoice_date")).dropna(
        subset=["partner_id"]
    )
    invoice_days = apply_with_single_shuffle(
        weekday_invoices, "partner_id", heavy_keys, _collect_invoice_dates
    )
    recovered_days = F.filter(
        F.coalesce("invoice_days", F.array()),
        lambda day: day["invoice_date"].between(
            F.col("period_start"), F.col("period_end")
        )
        & (day["loaded_at"] > F.col("created_at")),
    )
    day_counts = salted_join(
        requested_periods, invoice_days, "partner_id", "left", heavy_keys
    ).select(
        "notice_id",
        "partner_id",
        *period_cols,
        count_business_days("period_start", "period_end").alias("days_requested"),
        F.size(recovered_days).alias("days_recovered"),
    )
    outcomes = {
        "complete": F.col("days_recovered") == F.col("days_requested"),
        "none": F.col("days_recovered") == 0,
    }
    return day_counts.withColumn("outcome", first_matching_label(outcomes, "partial"))


def _collect_invoice_dates(deliveries: DataFrame) -> DataFrame:
    """Collect each partner's invoice dates and their latest load times, with at most one entry per calendar day."""
    latest_loads = deliveries.groupBy("partner_id", "invoice_date").agg(
        F.max("loaded_at").alias("loaded_at")
    )
    entries = F.collect_list(F.struct("invoice_date", "loaded_at"))
    return latest_loads.groupBy("partner_id").agg(entries.alias("invoice_days"))


def find_unwarranted_notices(
    queue: DataFrame,
    deliveries: DataFrame,
    exemptions: DataFrame,
    skips: DataFrame,
    sla_days: int,
) -> DataFrame:
    """Return the notices that should not have been created, with the first matching `reason`.

    The partner was 'exempt', was 'skipped' that day, was 'on_time' according to the data already loaded,
    or sent a file on time that was loaded late ('load_delay').
    """
    heavy_keys = _find_skewed_partners(queue, deliveries)
    notices = get_partner_notices(queue).withColumn("run_date", to_date("created_at"))
    notices = with_match_flag(notices, exemptions, "is_exempt", heavy=heavy_keys)
    notices = with_match_flag(
        notices, skips, "is_skipped", on=["partner_id", "run_date"], heavy=heavy_keys
    )
    # The as-of aggregation is ordered by file date: each notice matches all files dated on or after its cutoff.
    with_first_delivery = aggregate_as_of(
        notices.withColumn("cutoff", subtract_weekdays("run_date", sla_days)),
        deliveries,
        "partner_id",
        ("cutoff", "file_date"),
        heavy_keys,
        ties_are_earlier=False,
        first_loaded_at=min_after("loaded_at"),
        first_file_date=min_after("file_date"),
    )
    reasons = {
        "exempt": F.col("is_exempt"),
        "skipped": F.col("is_skipped"),
        "on_time": F.col("first_loaded_at") <= F.col("created_at"),
        "load_delay": F.col("first_file_date") < F.col("run_date"),
    }
    classified = with_first_delivery.select(
        "notice_id",
        "partner_id",
        "cutoff",
        first_matching_label(reasons).alias("reason"),
    )
    return classified.dropna(subset=["reason"])


def find_stale_address_notices(queue: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the notices whose recipient differs from the latest partner contact edit as of their creation."""
    edits = edits.filter(F.col("field_name") == "email_partner")
    notices = aggregate_as_of(
        get_partner_notices(queue, "meta.original_to"),
        edits,
        "partner_id",
        ("created_at", "edited_at"),
        _find_skewed_partners(queue, edits),
        edit=max_before(F.struct("edited_at", "edit_id", "new_value")),
    )
    addresses = notices.select(
        "notice_id",
        "partner_id",
        normalize_address("original_to").alias("used_address"),
        mailbox("edit.new_value").alias("current_address"),
        "edit.edit_id",
        "edit.edited_at",
    )
    current_address = F.col("current_address")
    return addresses.filter(
        current_address.isNotNull() & ~current_address.eqNullSafe(F.col("used_address"))
    )


def find_unresponsive_partners(
    queue: DataFrame, deliveries: DataFrame, registry: DataFrame, min_days: int
) -> DataFrame:
    """Return the partners with non-test notices on at least `min_days` days since their last load, and their owners."""
    non_test_notices = queue.filter(~F.col("meta.send_mode").eqNullSafe(TEST_MODE))
    notices = (
        with_partner_id(non_test_notices).select("partner_id", "created_at").dropna()
    )
    with_loads = salted_join(
        notices,
        get_latest_load_times(deliveries),
        "partner_id",
        "left",
        _find_skewed_partners(non_test_notices),
    )
    partners = (
        with_loads.filter(~is_true(F.col("created_at") <= F.col("last_loaded_at")))
        .groupBy("partner_id")
        .agg(
            F.max("last_loaded_at").alias("last_loaded_at"),
            F.count_distinct(to_date("created_at")).cast("int").alias("notice_days"),
            F.min("created_at").alias("first_notice_at"),
            F.max("created_at").alias("last_notice_at"),
        )
        .filter(F.col("notice_days") >= min_days)
    )
    with_owner = partners.join(
        deduplicate_registry(registry, "owner_name"), "partner_id", "left"
    )
    return with_owner.select("partner_id", "owner_name", *partners.columns[1:])


def check_notice_accuracy(
    queue: DataFrame, deliveries: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the omitted contacts and the error in reported days late for each notice to a registered partner."""
    heavy_keys = _find_skewed_partners(queue, deliveries)
    notices = aggregate_as_of(
        get_partner_notices(
            queue, "meta.original_to", "meta.original_cc", "meta.days_late"
        ),
        deliveries,
        "partner_id",
        ("created_at", "loaded_at"),
        heavy_keys,
        last_file_date=max_before("file_date"),
    )
    contacts = deduplicate_registry(registry, *CONTACT_FIELDS)
    missing_contacts = F.array_except(
        parse_recipients(*CONTACT_FIELDS),
        parse_recipients("original_to", "original_cc"),
    )
    actual_days = days_late("last_file_date", to_date("created_at"))
    return salted_join(notices, contacts, "partner_id", "inner", heavy_keys).select(
        "notice_id",
        "partner_id",
        F.sort_array(missing_contacts).alias("missing_contacts"),
        "last_file_date",
        actual_days.alias("actual_days"),
        F.col("days_late").alias("claimed_days"),
        (F.col("days_late").cast("long") - actual_days).alias("days_off"),
    )


def find_late_partner_days(
    deliveries: DataFrame,
    registry: DataFrame,
    exemptions: DataFrame,
    start_date: date,
    end_date: date,
    sla_days: int,
) -> DataFrame:
    """Return the weekdays in a date range on which each monitored partner started the day late, with `next_load_day`.

    A partner's known state changes only after a day with a load, so rows are generated from the intervals
    between load days. Only the late part of each interval is exploded into days.
    """
    partner_deliveries = deliveries.dropna(subset=["partner_id"])
    files = partner_deliveries.select(
        "partner_id", to_date("loaded_at").alias("load_day"), "file_date"
    )
    heavy_keys = find_heavy_keys("partner_id", files)
    num_partitions = estimate_num_partitions(deliveries)
    daily_loads = aggregate_daily_totals(
        files, "partner_id", "load_day", heavy_keys, num_partitions, file_date=F.max
    )
    partner_window = Window.partitionBy("partner_id").orderBy("load_day")
    intervals = filter_monitored(daily_loads, registry, exemptions).withColumns(
        {
            "last_file_date": F.max("file_date").over(partner_window),
            "next_load_day": F.lead("load_day").over(partner_window),
        }
    )
    late_start = F.greatest(
        F.date_add("load_day", 1),
        add_weekdays("last_file_date", sla_days + 1),
        F.lit(start_date),
    )
    late_end = F.least("next_load_day", F.lit(end_date))
    partner_days = intervals.filter(late_start <= late_end).withColumn(
        "run_date", F.explode(F.sequence(late_start, late_end))
    )
    late_partner_days = partner_days.filter(
        is_business_day("run_date")
        & is_overdue(subtract_weekdays("run_date", sla_days))
    )
    delay = days_late("last_file_date", "run_date").alias("days_late")
    return late_partner_days.select("partner_id", "run_date", delay, "next_load_day")


def measure_notice_effect(
    late_partner_days: DataFrame,
    queue: DataFrame,
    responses: DataFrame,
    resume_days: int,
) -> DataFrame:
    """Compare how often late days with and without a notice are followed by a load within `resume_days` weekdays.

    Groups the output of `find_late_partner_days` by `days_late`. Only successfully sent, non-test notices count.
    """
    non_test_notices = get_partner_notices(
        queue.filter(~F.col("meta.send_mode").eqNullSafe(TEST_MODE))
    )
    sent_notices = non_test_notices.join(
        responses.filter(succeeded()).select("notice_id").distinct(),
        "notice_id",
        "left_semi",
    )
    notified_days = sent_notices.withColumn("run_date", to_date("created_at"))
    has_resumed = F.col("next_load_day") <= add_weekdays("run_date", resume_days)
    agg_exprs = []
    for cohort, in_cohort in (
        ("chased", F.col("is_chased")),
        ("unchased", ~F.col("is_chased")),
    ):
        total = F.count_if(in_cohort)
        resumed = F.count_if(in_cohort & has_resumed)
        agg_exprs += [
            total.alias(cohort),
            resumed.alias(f"{cohort}_resumed"),
            F.try_divide(resumed, total).alias(f"{cohort}_rate"),
        ]
    return (
        with_match_flag(
            late_partner_days, notified_days, "is_chased", on=["partner_id", "run_date"]
        )
        .groupBy("days_late")
        .agg(*agg_exprs)
    )
