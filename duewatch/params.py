"""Parameters for a single run of the daily check."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime

import numpy as np

# Send modes: route notices to the test address or to the partners' real contacts.
TEST_MODE = "Teste"
PRODUCTION_MODE = "Producao"
SEND_MODES = (TEST_MODE, PRODUCTION_MODE)

# Audit record labels for dry-run and live dispatches.
SIMULATED_RUN = "SIMULACAO"
REAL_RUN = "PRODUCAO"

# Maximum allowed SLA limit: one year of business days.
MAX_SLA_DAYS = 260


def cutoff_date(run_date: date, sla_days: int, holidays: Sequence[date] = ()) -> date:
    """Return the earliest file date that is still on time: `sla_days` business days before `run_date`.

    If `sla_days` is 0, return the run date, rolled forward if it is not a business day.
    """
    return np.busday_offset(
        run_date, -sla_days, roll="forward", holidays=list(holidays)
    ).item()


@dataclass(frozen=True)
class RunParams:
    """Run parameters, validated on creation so that invalid values fail before a job writes any output.

    Attributes:
        run_date: the logical date of the run, treated as today.
        sla_days: maximum age of a partner's latest file, in business days.
        send_mode: 'Teste' redirects every notice to `test_email`; 'Producao' uses the real contacts.
        test_email: recipient of all notices in test mode.
        simulate: log the notices without sending them (dry run).
        skip_ids: partners excluded from the daily check and its reports on the run date, as if in `run_skips`.
        run_name: distinguishes an intentional second run for a date from a retry of the first.
        exempt_ids: the exempt partners. If given, the table `sla_exemptions` is not read and need not exist.
        delivery_columns: the canonical name for each delivery column that is named differently in the source.
    """

    run_date: date
    sla_days: int = 3
    send_mode: str = TEST_MODE
    test_email: str | None = "analista.teste@empresa.com"
    simulate: bool = True
    skip_ids: tuple[str, ...] = ()
    run_name: str = ""
    exempt_ids: tuple[str, ...] | None = None
    delivery_columns: Mapping[str, str] | None = field(default=None, hash=False)

    def __post_init__(self) -> None:
        if not isinstance(self.run_date, date) or isinstance(self.run_date, datetime):
            raise ValueError(f"run_date must be a date, got {self.run_date!r}")
        if self.send_mode not in SEND_MODES:
            raise ValueError(
                f"send_mode must be one of {SEND_MODES}, got {self.send_mode!r}"
            )
        if type(self.sla_days) is not int or not 0 <= self.sla_days <= MAX_SLA_DAYS:
            raise ValueError(
                f"sla_days must be an integer from 0 to {MAX_SLA_DAYS}, got {self.sla_days!r}"
            )
        if self.send_mode == TEST_MODE and not self.test_email:
            raise ValueError("test mode needs a test_email")
        if not isinstance(self.simulate, bool):
            raise ValueError(f"simulate must be True or False, got {self.simulate!r}")
        for name, ids in (
            ("skip_ids", self.skip_ids),
            ("exempt_ids", self.exempt_ids or ()),
        ):
            if isinstance(ids, str) or not all(isinstance(item, str) for item in ids):
                raise ValueError(
                    f"{name} must be a sequence of partner ids, got {ids!r}"
                )
        if not re.fullmatch(r"[A-Za-z0-9_]*", self.run_name):
            raise ValueError(
                f"run_name may hold only letters, digits and '_', got {self.run_name!r}"
            )

    @property
    def cutoff(self) -> date:
        """The SLA cutoff date. A partner whose latest file is older than this is late."""
        return cutoff_date(self.run_date, self.sla_days)

    @property
    def run_mode(self) -> str:
        """The dispatch mode, as written to audit records."""
        return SIMULATED_RUN if self.simulate else REAL_RUN

    @property
    def run_id(self) -> str:
        """The id under which the run's outputs are stored. Test and production runs never share an id."""
        parts = (f"{self.run_date:%Y%m%d}", self.send_mode, self.run_name)
        return "-".join(part for part in parts if part)

    @property
    def fingerprint(self) -> str:
        """A hash of the settings that affect the notices but are not part of `run_id`."""
        exempt = None if self.exempt_ids is None else sorted(set(self.exempt_ids))
        columns = sorted((self.delivery_columns or {}).items())
        settings = (
            self.sla_days,
            self.test_email,
            sorted(set(self.skip_ids)),
            exempt,
            columns,
        )
        return hashlib.sha256(repr(settings).encode()).hexdigest()[:12]


# Defaults for jobs called without parameters. The dates are fixed to keep those calls
# reproducible; the CLI uses today's date instead.
DEFAULT_RUN = RunParams(run_date=date(2026, 7, 15))
DEFAULT_PRODUCTION_RUN = RunParams(
    run_date=DEFAULT_RUN.run_date, send_mode=PRODUCTION_MODE
)
DEFAULT_REPORTED_RUN = replace(
    DEFAULT_PRODUCTION_RUN, exempt_ids=("D07", "D08", "P00000042")
)
HISTORY_START = date(2025, 12, 1)
