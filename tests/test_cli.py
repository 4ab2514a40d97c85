from datetime import date

import pytest

from duewatch.cli import build_parser, get_job_kwargs, main
from duewatch.jobs import JOBS
from duewatch.params import RunParams
from duewatch.plans.daily_check import late_partners
from tests.support import assert_same_rows


def parse_job_arguments(*argv):
    return get_job_kwargs(build_parser().parse_args([*argv, "--data-dir", "tables"]))


def test_every_job_requires_only_data_dir():
    assert all(parse_job_arguments(name)["data_dir"] == "tables" for name in JOBS)


def test_daily_run_defaults_to_today_and_simulated_test_mode_unless_overridden():
    assert parse_job_arguments("daily_sla_run")["params"] == RunParams(
        date.today(), send_mode="Teste", simulate=True
    )
    job_kwargs = parse_job_arguments(
        "daily_sla_run",
        "--send",
        "--send-mode",
        "Producao",
        "--skip",
        "A",
        "B",
        "--use-skip-list",
    )
    assert job_kwargs["params"] == RunParams(
        date.today(), send_mode="Producao", simulate=False, skip_ids=("A", "B")
    )
    assert job_kwargs["use_skip_list"] is True


def test_parses_exemptions_and_column_mapping_and_disables_sending_by_default():
    params = parse_job_arguments(
        "daily_run_report",
        "--exempt",
        "D07",
        "--delivery-columns",
        '{"cnpj": "tax_id"}',
    )["params"]
    assert (params.exempt_ids, params.delivery_columns, params.simulate) == (
        ("D07",),
        {"cnpj": "tax_id"},
        True,
    )
    assert parse_job_arguments("daily_run_report")["params"].exempt_ids is None
    assert not any(
        parse_job_arguments(name)["send"]
        for name in ("webhook_dispatch", "saved_notice_send")
    )


def test_invalid_params_exit_with_error_message(capsys):
    with pytest.raises(SystemExit):
        main(["daily_sla_run", "--data-dir", "tables", "--sla-days", "999"])
    assert "sla_days must be" in capsys.readouterr().err


def test_result_is_saved_or_printed(spark, awkward_dir, tmp_path, capsys):
    argv = [
        "late_partners",
        "--data-dir",
        awkward_dir,
        "--run-date",
        "2026-07-11",
        "--sla-days",
        "5",
    ]
    main([*argv, "--output", str(tmp_path / "late")])
    expected_df = late_partners(
        spark, awkward_dir, RunParams(date(2026, 7, 11), sla_days=5)
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "late")), expected_df)
    main(argv)
    assert "days_late" in capsys.readouterr().out
