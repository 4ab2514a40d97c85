"""Small, seeded test tables covering ties, boundary values, nulls, duplicates and a skewed partner key.

All names, addresses and malformed lines are synthetic.
"""

from __future__ import annotations

import json
from datetime import date, datetime, time, timedelta
from random import Random

RUN_DATE = date(2026, 7, 15)
SKEWED_PARTNER_ID = "P00"
PARTNERS = [f"P{i:02d}" for i in range(60)]
EDGE_CASE_IDS = [
    "",
    "nan",
    "p01",
    " P02\t",
    "P03\xa0",
    "it's",
    "Ñ1",
    "\U0001f600",
    "\uff21",
    "ghost",
    "stranger",
]

TAX_IDS = [f"{root:08d}{branch:04d}01" for root in range(1, 40) for branch in (1, 2)]
EDGE_CASE_TAX_IDS = [
    None,
    "",
    "1000101",
    "00.000.002/0001-01",
    "0" * 15,
    "n/a",
    "00000001000101\n",
    "\u0661" * 14,
]
CONTACTS = [
    *(
        None,
        "0",
        " 0 ",
        "nan",
        "NaN",
        "None",
        "N/A",
        "",
        "\t\xa0",
        "no-at",
        "@",
        "a@@b",
        "a b@c",
        "a@b;",
    ),
    *(
        "A@x.example",
        "\u2003a@x.example\n",
        "a@x.example; B@y.example",
        "qa@test.example",
        "é@ü.example",
    ),
]
TEXTS = [
    *(None, "", " ", "NA", "null", " nan "),
    *('a "b", c', "a\r\nb\rc\n", "back\\slash\\", "Ação/\U0001f600", "\x01\x1f"),
]
TIMES = [
    time(0),
    time(8),
    time(8, 0, 0, 1),
    time(8, 0, 59, 500000),
    time(9),
    time(23, 30),
    time(23, 59, 59, 999999),
]
COUNTS = [None, 0, -1, 2**31 - 1, 1, 25, 400, 401, 5000]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows for every table, keyed by table name."""
    return _RowGenerator(seed).tables()


class _RowGenerator(Random):
    def tables(self) -> dict[str, list[dict]]:
        deliveries = self.with_repeats([self.delivery() for _ in range(2500)])
        null_row = dict.fromkeys(deliveries[0]) | {"loaded_at": datetime(2026, 7, 1)}
        notices = [self.notice(i) for i in range(-3, 600)]
        return {
            "partner_registry": [
                self.registry_row(3 * i) for i in self.sample(range(100), 90)
            ],
            "deliveries": deliveries + deliveries[:1] * 100 + [null_row] * 2,
            "delivery_csv_lines": [
                self.export_line(i, self.choice(deliveries)) for i in range(500)
            ],
            "sla_exemptions": self.with_repeats([self.exemption() for _ in range(16)]),
            "run_skips": self.with_repeats([self.skip() for _ in range(150)]),
            "contact_edits": self.with_repeats([self.edit(i) for i in range(500)]),
            "notice_queue": self.with_repeats(notices),
            "dispatch_responses": self.with_repeats(
                [self.response(i, notices) for i in range(700)]
            ),
            "payload_files": [self.payload_file(i) for i in range(80)],
            "audit_logs": [self.audit_log(i) for i in range(40)],
            "sla_runs": [self.run(i) for i in range(24)],
            "holiday_calendar": self.with_repeats(
                [{"holiday_date": self.day(25)} for _ in range(8)]
            ),
        }

    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.15
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def partner(self) -> str:
        return (
            SKEWED_PARTNER_ID
            if self.random() < 0.34
            else self.mostly(self.choice(PARTNERS), EDGE_CASE_IDS)
        )

    def day(self, lookback_days: int) -> date:
        return RUN_DATE - timedelta(days=self.randrange(-2, lookback_days))

    def moment(self, lookback_days: int = 30) -> datetime:
        return datetime.combine(self.day(lookback_days), self.choice(TIMES))

    def registry_row(self, position: int) -> dict:
        partner_email = f"user{self.randrange(150)}@z.example"
        return {
            "registry_pos": position,
            "owner_name": self.choice([None, "", "Ana", " ANA\xa0", "Bia", "Çá", "Dé"]),
            "partner_id": self.mostly(
                self.choice(PARTNERS + ["silent"] * 3),
                [SKEWED_PARTNER_ID] * 5 + EDGE_CASE_IDS[:8],
                0.25,
            ),
            "partner_name": self.mostly(f"Firm {position}", TEXTS, 0.4),
            "registry_tax_id": self.mostly(
                self.choice(TAX_IDS), EDGE_CASE_TAX_IDS + TAX_IDS[:1] * 4, 0.4
            ),
            "base_code": self.mostly(
                "base", [None, "", "b.se", "base_1", "\U0001f600("]
            ),
            "source_key": self.choice(TEXTS),
            "is_complete": self.choice(["Sim", "n/a", "NULL", None]),
            "email_partner": self.mostly(partner_email, CONTACTS, 0.5),
            "email_internal": self.mostly("desk@hq.example", CONTACTS, 0.4),
            "email_extra": self.mostly("0", CONTACTS, 0.4),
        }

    def delivery(self) -> dict:
        partner_id = self.partner()
        partner_rng = Random(partner_id)
        inactivity = timedelta(
            days=(
                0
                if partner_id == SKEWED_PARTNER_ID
                else partner_rng.choice([0, 0, 4, 7, 8, 12, 30, 200])
            )
        )
        file_date = (
            self.day(
                240 if partner_id == SKEWED_PARTNER_ID else partner_rng.choice([10, 50])
            )
            - inactivity
        )
        suffix = self.choice(["", "", "_2", "_", "_x", "_\u0662"])
        edge_case_dates = [None, date(1970, 1, 1), date(1969, 12, 27)] + [
            date(2027, 1, 1)
        ] * (partner_rng.random() < 0.1)
        return {
            "partner_id": self.mostly(partner_id, [None], 0.03),
            "tax_id": self.mostly(
                partner_rng.choice(TAX_IDS), EDGE_CASE_TAX_IDS + TAX_IDS[:6]
            ),
            "invoice_date": self.mostly(
                file_date
                - timedelta(days=partner_rng.choice([1, 9]) * self.randrange(1, 3)),
                [None],
            ),
            "file_date": (
                None
                if partner_id == "P59"
                else self.mostly(file_date, edge_case_dates, 0.01)
            ),
            "line_count": self.mostly(100, COUNTS, 0.3),
            "file_name": self.mostly(f"base_{file_date:%Y%m%d}{suffix}.csv", TEXTS),
            "loaded_at": datetime.combine(
                file_date + timedelta(days=self.mostly(0, [-1, 1, 6, 15])),
                self.choice(TIMES),
            ),
        }

    def export_line(self, line_id: int, delivery: dict) -> dict:
        fields = [
            "" if value is None else str(value) for value in list(delivery.values())[:6]
        ]
        invalid_dates = [
            "2026-02-30",
            "2026-7-1",
            "01/07/2026",
            "2026-07-01 ",
            "2026-07-01T00",
            "0000-01-01",
            "2026-07",
        ]
        fields[2] = self.mostly(fields[2], invalid_dates, 0.08)
        fields[3] = self.mostly(fields[3], invalid_dates, 0.05)
        fields[4] = self.mostly(
            fields[4],
            ["7", "007", "-0", "+7", " 7", "7.0", "-", "2147483648", "-2147483648"],
            0.3,
        )
        fields[5] = self.mostly(fields[5], ["new.csv", "x" * 5000, '"' * 3000])
        line = ",".join(
            self.mostly(field, ['"' + field.replace('"', '""') + '"'], 0.4)
            for field in fields
        )
        header = "partner_id,tax_id,invoice_date,file_date,line_count,file_name"
        edge_cases = [
            None,
            "",
            " ",
            header,
            line + ",",
            line + "\n",
            '"' + line,
            line.replace(",", ";"),
            ",,,,,",
        ]
        return {
            "line_id": line_id,
            "export_file": f"e{line_id // 90}.csv",
            "raw_line": self.mostly(line, edge_cases),
        }

    def exemption(self) -> dict:
        return {
            "partner_id": self.mostly(
                self.choice(PARTNERS[1:14]), [None, "p20", "silent"], 0.25
            ),
            "agreed_days": self.choice([None, -1, 0, 1, 5, 7, 260, 261]),
            "reason": self.choice([None, "", "weekly", "Weekly", "époque"]),
        }

    def skip(self) -> dict:
        run_date = self.mostly(self.day(30), [RUN_DATE])
        return {
            "run_date": run_date,
            "partner_id": self.mostly(self.partner(), [None]),
            "reason": self.choice(TEXTS),
        }

    def edit(self, edit_id: int) -> dict:
        field_name = self.choice(
            ["email_partner"] * 4
            + ["email_internal", "email_extra", "EMAIL_EXTRA", None]
        )
        return {
            "edit_id": edit_id,
            "partner_id": self.partner(),
            "edited_at": self.moment(),
            "field_name": field_name,
            "new_value": self.mostly(self.choice([None, "a@x.example"]), CONTACTS, 0.4),
        }

    def notice(self, index: int) -> dict:
        meta = {
            "partner_id": self.mostly(self.partner(), [None], 0.05),
            "original_to": self.choice(CONTACTS),
            "original_cc": self.choice(CONTACTS),
            "send_mode": self.choice(["Producao", "Producao", "Teste", "teste", None]),
            "days_late": self.choice([None, 4]),
        }
        return {
            "notice_id": 7 * index,
            "run_id": self.mostly(self.randrange(2, 27), [5], 0.3),
            "created_at": self.moment(),
            "to_addr": self.mostly("a@x.example", CONTACTS, 0.6),
            "cc_addr": self.choice(CONTACTS),
            "subject": self.mostly("Reminder", TEXTS, 0.4),
            "body": self.choice(TEXTS),
            "importance": self.choice(["high", None]),
            "meta": self.mostly(meta, [None, {}], 0.06),
        }

    def response(self, response_id: int, notices: list[dict]) -> dict:
        notice = self.mostly(self.choice(notices), notices[:1], 0.3)
        latency = timedelta(
            minutes=self.choice([-1, 0, 10, 20, 40, 60, 2000]),
            microseconds=self.mostly(0, [1]),
        )
        return {
            "response_id": response_id,
            "notice_id": self.mostly(notice["notice_id"], [1], 0.03),
            "responded_at": notice["created_at"] + latency,
            "http_status": self.choice([None, 200, 202, 399, 400, 500, 503]),
            "error_text": self.mostly(None, ["", "timed out", "trace\n  line 1"], 0.3),
            "elapsed_ms": self.choice([None, 5]),
        }

    def payload_file(self, file_id: int) -> dict:
        def make_payload() -> dict:
            metadata = self.choice(
                [{"distribuidor_id": self.partner()}] * 4
                + [{}, None, 5, {"dias_atraso": "x"}]
            )
            fields = {
                "to": self.choice(CONTACTS),
                "cc": self.choice(CONTACTS),
                "subject": self.choice(TEXTS),
            }
            fields.update(_metadata=metadata, extra=[{"to": "nested"}], TO="other case")
            return {key: value for key, value in fields.items() if self.random() < 0.9}

        payloads = [make_payload() for _ in range(self.randrange(5))]
        text = json.dumps(
            payloads, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )
        edge_cases = [
            None,
            "",
            "null",
            text[:-1],
            text + "]",
            text + text,
            f"{text},{text}",
            text + "x",
            f" \n{text}\n",
        ]
        edge_cases += [
            json.dumps(make_payload()),
            json.dumps([*payloads, None]),
            json.dumps([*payloads, 1]),
            repr(payloads),
        ]
        return {
            "file_id": file_id,
            "run_id": file_id % 5,
            "file_text": self.mostly(text, edge_cases, 0.5),
        }

    def audit_log(self, log_id: int) -> dict:
        def make_entry() -> dict | None:
            status = self.choice(
                ["simulado", "enviado", "erro: x", "erro", "ERRO", "sem erro", "", None]
            )
            fields = {
                "partner_id": self.partner(),
                "cc_addr": self.choice(CONTACTS),
                "status": status,
            }
            return self.mostly(
                {**fields, "logged_at": self.mostly(self.moment(), [None])}, [None]
            )

        details = self.mostly([make_entry() for _ in range(self.randrange(3))], [None])
        counters = {
            name: self.mostly(0, [None, 1], 0.3)
            for name in ("total_payloads", "sent_count", "error_count")
        }
        return {
            "log_id": log_id,
            "executed_at": self.moment(),
            "run_mode": "PRODUCAO",
            "details": details,
            **counters,
        }

    def run(self, run_id: int) -> dict:
        # 2026-03-08 02:30 falls in New York's DST gap (02:00 to 03:00).
        started_at = self.mostly(
            self.moment(), [datetime(2026, 3, 8, 2, 30), datetime(2026, 7, 1, 8)], 0.25
        )
        return {
            "run_id": run_id,
            "run_date": self.mostly(started_at.date(), [self.day(30)], 0.3),
            "started_at": started_at,
            "sla_days": self.mostly(3, [None, -1, 0, 0, 1, 260, 261], 0.5),
            "send_mode": self.choice(
                ["Producao", "Producao", "Teste", "Teste", "Teste ", None]
            ),
            "test_email": self.choice([None, "", " QA@test.example", "a@x.example"]),
            "simulate": self.choice([False, False, True, None]),
        }
