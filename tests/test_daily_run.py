"""End-to-end tests for the daily SLA check. All partners and addresses are synthetic."""

import json
from dataclasses import replace
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duewatch.params import DEFAULT_PRODUCTION_RUN, DEFAULT_RUN, RunParams
from duewatch.plans.daily_check import (
    late_partners,
    skipped_past_cutoff,
    sla_sensitivity,
)
from duewatch.plans.daily_run import (
    daily_run_report,
    daily_sla_run,
    late_notices_production_run,
    late_notices_run,
)
from duewatch.plans.data_quality import recipient_routing
from duewatch.plans.reports import owner_scorecard
from duewatch.sources.webhook import Endpoint
from tests.support import (
    add_rows,
    delivery,
    make_registry_rows,
    stop_while_writing,
    read_committed_rows,
    write_tables,
)

# Age in calendar days of the latest file for partners D01 to D15.
FILE_AGES = (0, 4, 0, 17, 6, 1, 1, 0, 0, 1, 4, 5, 0, 9, 1)


@pytest.fixture
def two_late(tmp_path):
    """Write source tables for five partners.

    A is late, B is late and on today's skip list, C is on the cutoff, D is exempt and E has no deliveries.
    """
    contacts = {
        "email_partner": " p@firm.example\t",
        "email_internal": "desk@hq.example",
        "email_extra": "x@y.example",
    }
    return write_tables(
        tmp_path / "tables",
        partner_registry=make_registry_rows(
            *"ABCDE", partner_name="AÇÚCAR {X}", **contacts
        ),
        deliveries=[
            delivery(partner, date(2026, 7, day))
            for partner, day in zip("ABCD", (3, 9, 10, 1))
        ],
        sla_exemptions=[{"partner_id": "D"}, {"partner_id": None}],
        run_skips=[
            {"run_date": date(2026, 7, day), "partner_id": partner}
            for partner, day in zip("AB", (14, 15))
        ],
    )


@pytest.mark.parametrize(
    ("day", "expected"),
    [
        (13, {"D04": 11, "D05": 4, "D14": 5}),
        (14, {"D04": 11, "D05": 4, "D14": 6}),
        (15, {"D04": 12, "D05": 4, "D14": 7}),
        (16, {"D02": 3, "D04": 13, "D05": 4, "D11": 3, "D12": 3, "D14": 7}),
        (17, {"D02": 4, "D04": 13, "D05": 4, "D11": 4, "D12": 4, "D14": 7}),
        (18, {"D02": 3, "D04": 12, "D05": 4, "D11": 3, "D12": 4, "D14": 6}),
        (19, {"D04": 11, "D05": 4, "D12": 3, "D14": 5}),
    ],
)
def test_days_late_for_fixed_file_ages_by_day_of_week(spark, tmp_path, day, expected):
    run_date = date(2026, 7, day)
    age_by_partner = {f"D{i:02d}": age for i, age in enumerate(FILE_AGES, 1)}
    data_dir = write_tables(
        tmp_path,
        partner_registry=make_registry_rows(*age_by_partner),
        deliveries=[
            delivery(partner, run_date - timedelta(days=age))
            for partner, age in age_by_partner.items()
        ],
        sla_exemptions=[{"partner_id": "D07"}, {"partner_id": "D08"}],
    )
    late_df = late_partners(spark, data_dir, RunParams(run_date))
    assert {row.partner_id: row.days_late for row in late_df.collect()} == expected


def test_recipient_routing(spark, tmp_path):
    cases = [
        (("p@x", "i@x", "e@x"), ("p@x", "i@x;e@x", False, False)),
        (("p@x", "i@x", " None "), ("p@x", "i@x", False, False)),
        (("0", "i@x", "e@x"), ("i@x", "e@x", True, False)),
        ((None, None, None), ("nan", "", True, True)),
        (("p@x", "\xa0", "e@x"), ("p@x", "e@x", False, True)),
        (("N/A", "0", "NaN"), ("N/A", "0;NaN", False, True)),
    ]
    email_columns = ("email_partner", "email_internal", "email_extra")
    registry = [
        row | dict(zip(email_columns, emails))
        for row, (emails, _) in zip(make_registry_rows(*"ABCDEF"), cases)
    ]
    routing_df = recipient_routing(
        spark, write_tables(tmp_path, partner_registry=registry)
    )
    assert [row[2:] for row in sorted(routing_df.collect())] == [
        expected for _, expected in cases
    ]


def test_saved_notice_has_expected_text_and_metadata(spark, two_late, tmp_path):
    late_notices_run(
        spark, two_late, replace(DEFAULT_RUN, skip_ids=("B",)), tmp_path / "work"
    )
    text = "".join(
        file.read_text(encoding="utf-8") for file in (tmp_path / "work").rglob("*.json")
    )
    assert "AÇÚCAR" in text
    assert json.loads(text) == {
        "to": "analista.teste@empresa.com",
        "cc": "",
        "subject": "Dados Pendentes - AÇÚCAR {X}",
        "body": (
            "Prezado(a),\n\nIdentificamos que os dados de sell-out de AÇÚCAR {X} nao foram recebidos desde "
            "03/07/2026.\n\nSolicitamos o envio retroativo dos dados referentes ao periodo de 04/07/2026 a "
            "15/07/2026.\n\nCaso ja tenha enviado, por favor desconsidere esta mensagem.\n\n"
            "Atenciosamente,\nEquipe de Inteligencia de Vendas"
        ),
        "importance": "high",
        "_metadata": {
            "distribuidor_id": "A",
            "destinatario_original": "p@firm.example",
            "cc_original": "desk@hq.example;x@y.example",
            "modo": "Teste",
            "dias_atraso": 8,
        },
        "notice_id": "20260715-Teste/1",
        "run_id": "20260715-Teste",
        "registry_pos": 1,
        "tax_id": None,
        "period_start": "2026-07-04",
        "period_end": "2026-07-15",
    }


def test_production_notices_use_real_contacts_and_preserve_other_runs(
    spark, two_late, tmp_path
):
    work_dir = tmp_path / "work"
    late_notices_run(spark, two_late, work_dir=work_dir)
    notices = late_notices_production_run(spark, two_late, work_dir=work_dir).collect()
    assert [(row.partner_id, row.to_addr) for row in notices] == [
        ("A", "p@firm.example")
    ]
    saved_run_ids = sorted(
        row["run_id"] for row in read_committed_rows(work_dir / "notices", "json")
    )
    assert saved_run_ids == [
        DEFAULT_PRODUCTION_RUN.run_id,
        DEFAULT_RUN.run_id,
        DEFAULT_RUN.run_id,
    ]


def test_run_resumes_without_duplicates_after_failure_at_each_step(
    spark, two_late, tmp_path
):
    work_dir = tmp_path / "work"
    for table_name in ("checks", "notices", "run_log", "run_audit"):
        with stop_while_writing(table_name):
            daily_sla_run(spark, two_late, work_dir=work_dir)
    summary = daily_sla_run(spark, two_late, work_dir=work_dir).collect()
    assert summary == [
        (
            date(2026, 7, 15),
            date(2026, 7, 10),
            5,
            3,
            2,
            1,
            2,
            2,
            0,
            "Teste",
            "SIMULACAO",
        )
    ]

    add_rows(two_late, "deliveries", [delivery("A", date(2026, 7, 15))])
    assert daily_sla_run(spark, two_late, work_dir=work_dir).collect() == summary
    log_rows = read_committed_rows(work_dir / "run_log")
    assert sorted((row["partner_id"], row["status"]) for row in log_rows) == [
        ("A", "simulado"),
        ("B", "simulado"),
    ]
    assert all(
        row["logged_at"] and row["to_addr"] == DEFAULT_RUN.test_email
        for row in log_rows
    )
    assert len(read_committed_rows(work_dir / "notices", "json")) == 2
    assert len(read_committed_rows(work_dir / "run_audit", "json")) == 1


def test_each_run_writes_separate_outputs_even_with_no_late_partners(
    spark, two_late, tmp_path
):
    work_dir = tmp_path / "work"
    assert (
        daily_sla_run(spark, two_late, work_dir=work_dir, use_skip_list=True)
        .first()
        .notices
        == 1
    )
    summary = daily_sla_run(
        spark, two_late, RunParams(date(2026, 7, 6)), work_dir
    ).first()
    assert (summary.monitored, summary.late_count, summary.sent_count) == (5, 0, 0)
    assert sorted(
        row["sent_count"] for row in read_committed_rows(work_dir / "run_audit", "json")
    ) == [0, 1]
    assert len(read_committed_rows(work_dir / "run_log")) == 1


def test_rejects_resume_with_different_params(spark, two_late, tmp_path):
    work_dir = tmp_path / "work"
    longer_sla_params = replace(DEFAULT_RUN, sla_days=5)
    with stop_while_writing("notices"):
        daily_sla_run(spark, two_late, work_dir=work_dir)
    with pytest.raises(ValueError, match="other settings"):
        daily_sla_run(spark, two_late, longer_sla_params, work_dir)
    with pytest.raises(ValueError, match="other settings"):
        daily_sla_run(spark, two_late, work_dir=work_dir, use_skip_list=True)
    assert (
        daily_sla_run(
            spark, two_late, replace(longer_sla_params, run_name="second"), work_dir
        )
        .first()
        .late_count
        == 1
    )


def test_run_dispatches_previously_saved_notices(spark, two_late, tmp_path):
    assert late_notices_run(spark, two_late, work_dir=tmp_path / "work").count() == 2
    add_rows(two_late, "partner_registry", [{"registry_pos": 9, "partner_id": "A"}])
    assert (
        daily_sla_run(spark, two_late, work_dir=tmp_path / "work").first().sent_count
        == 2
    )


def test_live_run_requires_endpoint_and_work_dir(spark, two_late, tmp_path):
    live_params = replace(DEFAULT_RUN, simulate=False)
    with pytest.raises(ValueError, match="WEBHOOK_URL"):
        daily_sla_run(spark, two_late, live_params, tmp_path / "work")
    assert not (tmp_path / "work").exists()
    with pytest.raises(ValueError, match="work_dir"):
        daily_sla_run(
            spark, two_late, live_params, endpoint=Endpoint("https://mail.invalid/")
        )


def test_report_runs_without_exemption_table_and_saves_all_entries(spark, tmp_path):
    registry = make_registry_rows(
        "B",
        "D07",
        "A",
        partner_name="Firm",
        email_partner="p@firm.example",
        email_internal="",
    )
    add_rows(tmp_path, "partner_registry", registry)
    add_rows(
        tmp_path,
        "deliveries",
        [delivery(partner, date(2026, 7, 9)) for partner in ("A", "B", "D07")],
    )
    expected = (
        "p@firm.example",
        "",
        "Dados Pendentes - Firm",
        "simulado",
        "OK",
        "SIMULACAO",
        2,
        2,
        0,
    )
    for _ in range(2):
        assert daily_run_report(spark, tmp_path, work_dir=tmp_path).collect() == [
            (1, "B", *expected),
            (2, "A", *expected),
        ]
    assert [
        row[:3] for row in daily_run_report(spark, tmp_path, part="preview").collect()
    ] == [expected[:3]]
    assert daily_run_report(
        spark, tmp_path, RunParams(date(2026, 7, 10), exempt_ids=()), tmp_path
    ).isEmpty()

    documents = (
        json.loads(file.read_bytes())
        for file in tmp_path.glob("run_documents/*/*/part-*")
    )
    empty_doc, populated_doc = sorted(
        documents, key=lambda document: document["total_payloads"]
    )
    assert (
        list(empty_doc)
        == list(populated_doc)
        == ["data_execucao", "modo", "total_payloads", "enviados", "erros", "detalhes"]
    )
    assert list(empty_doc.values())[1:] == ["SIMULACAO", 0, 0, 0, []]
    assert list(populated_doc["detalhes"][1]) == [
        "distribuidor_id",
        "to",
        "cc",
        "subject",
        "status",
        "timestamp",
    ]


def test_part_files_concatenate_into_one_json_document(
    strained_spark, awkward_dir, tmp_path
):
    report = sorted(
        daily_run_report(strained_spark, awkward_dir, work_dir=tmp_path).collect()
    )
    part_files = sorted(tmp_path.glob("run_documents/*/*/part-*"))
    document = json.loads(b"".join(file.read_bytes() for file in part_files))
    assert len(part_files) > 1 and document["total_payloads"] == len(report) > 50
    assert [tuple(entry.values())[:5] for entry in document["detalhes"]] == [
        row[1:6] for row in report
    ]


def test_reports_respect_skip_ids(spark, two_late):
    params = replace(DEFAULT_RUN, skip_ids=("A",))
    skip_reasons = {
        row.partner_id: row.reasons
        for row in skipped_past_cutoff(spark, two_late, params).collect()
    }
    assert skip_reasons == {"A": ["setting of the run"], "B": []}
    assert (
        sla_sensitivity(spark, two_late, params).filter("sla_days = 3").first().notices
        == 1
    )
    assert owner_scorecard(spark, two_late, params).first().late_count == 1


def test_nonstandard_delivery_schema_requires_column_mapping(spark, tmp_path):
    source_row = {
        "Sender": "A",
        "cnpj": "007",
        "nota": "2026-06-01",
        "landed": "2026-06-02",
        "lines": 5,
        "name": "a.csv",
    }
    pq.write_table(pa.Table.from_pylist([source_row]), tmp_path / "deliveries.parquet")
    add_rows(tmp_path, "partner_registry", make_registry_rows("A"))
    params = replace(DEFAULT_RUN, exempt_ids=())
    with pytest.raises(
        ValueError, match="deliveries lacks the required columns: partner_id, tax_id"
    ):
        daily_sla_run(spark, tmp_path, params, tmp_path / "work")
    assert not (tmp_path / "work").exists()

    target_columns = (
        "partner_id",
        "tax_id",
        "invoice_date",
        "file_date",
        "line_count",
        "file_name",
    )
    mapped_params = replace(
        params, delivery_columns=dict(zip(source_row, target_columns))
    )
    assert daily_sla_run(spark, tmp_path, mapped_params).first().late_count == 1
