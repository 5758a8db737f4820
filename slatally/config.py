"""Business constants of the service-level schemes.

Every value the schemes hard-code (state codes, type names, rate-card codes,
prices, budgets) lives in one frozen dataclass so that a deployment can
override it without touching the jobs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime


@dataclass(frozen=True)
class SlaConfig:
    # Status codes in the change log: the clock starts on "open", stops on "close".
    open_code: str = "1"
    close_code: str = "5"

    # Issue-type names (issue_constants.pname of kind IssueType): incident, change.
    incident_type: str = "Инцидент"
    change_type: str = "Изменение"
    # Issue-type ids used by the piecework report: incident, change.
    piecework_types: tuple[int, ...] = (32, 38)

    # Resolution codes: "won't fix" leaves the schemes; "fixed" is required by piecework.
    wont_fix: int = 2
    fixed: int = 1

    # Custom fields: responsible user name, manual weighted-downtime override, location.
    responsible_field: int = 10510
    override_field: int = 11020
    location_field: int = 10511

    # Rate-card parameter codes carried in factors.priority_id.
    code_b: int = 995  # fixed budget
    code_a: int = 996  # variable budget
    code_qpl: int = 997  # planned availability
    code_change_price: int = 998
    code_incident_price: int = 999
    code_fee: int = 1000  # fixed monthly fee
    weight_codes: tuple[int, ...] = (1, 2, 3, 4, 5)

    # owners.sla_type values.
    penalty_type: int = 0
    reward_type: int = 1
    uptime_type: int = 2
    fixed_type: int = 3

    # Ledger bonus types: penalty and reward, uptime, fixed fee.
    bonus_penalty: int = 20
    bonus_uptime: int = 21
    bonus_fixed: int = 22

    # Minutes of a 30-day month; every month is measured against it.
    month_minutes: int = 43200

    # Uptime scheme: prize and availability target.
    uptime_prize: float = 7000.0
    uptime_target: float = 0.996

    # Piecework prices, scope and exempt issue keys.
    on_time_price: int = 50
    late_price: int = -500
    piecework_project: int = 10070
    exempt_keys: tuple[str, ...] = ("OPS-17", "OPS-23")

    # Report pickers: the service project and the on-call group.
    service_project: int = 10070
    duty_group: str = "infra-duty"

    # Site whose tickets carry the location flag, and the flag value.
    flagged_location: str = "Филиал «Юг»"
    location_flag_value: int = 100

    # Backfill horizon: penalty, reward and fixed start; uptime start; subject-format cut-over.
    backfill_start: date = date(2013, 1, 1)
    uptime_start: date = date(2013, 2, 1)
    format_cutover: datetime = datetime(2014, 2, 1)

    # Posting date used when an issue has no close in the period.
    no_close_posted: datetime = datetime(1899, 12, 31)

    # Ledger labels.
    month_bonus_label: str = "type of: month bonus"
    penalty_label_prefix: str = "type of:"
    reward_label_prefix: str = "type of: "

    # Alert subject forms: old server "<check>:PROBLEM", new server "PROBLEM: <check>".
    old_problem_suffix: str = ":PROBLEM"
    old_ok_suffix: str = ":OK"
    new_problem_prefix: str = "PROBLEM: "
    new_ok_prefix: str = "OK: "


DEFAULT = SlaConfig()
