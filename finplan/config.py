"""One settings object for every value the pipeline would otherwise hard-code."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    """Business constants, with the defaults the group's finance team uses.

    ``calendar_start`` and ``calendar_days`` bound the daily date spine: ledger,
    bank and intercompany rows dated outside it get a NULL period.
    """

    reporting_currency: str = "PHP"
    # The only foreign currency with a rate table; every other non-peso code
    # is converted at this currency's rate unless strict conversion is asked for.
    rate_currency: str = "USD"
    calendar_start: date = date(2025, 1, 1)
    calendar_days: int = 730
    # Reforecast versions that staging keeps (exact text).
    forecast_versions: tuple[str, ...] = ("RF1", "RF2", "RF3")
    # Adjustment types that the adjustment staging keeps (exact text).
    adjustment_types: tuple[str, ...] = ("ACCRUAL", "REVERSAL", "RECLASSIFICATION", "CORRECTION")
    shared_service_cost_center: str = "CC-SHARED-SVC"
    group_subsidiary: str = "GROUP"
    revenue_account_type: str = "Revenue"
    # Cash-flow category -> ledger account the bank line is booked against.
    cash_accounts: tuple[tuple[str, str], ...] = (
        ("Operating", "4001"),
        ("Investing", "6004"),
        ("Financing", "7001"),
    )
    default_cash_account: str = "4001"
    # Budget variance ratio down to which a period still counts as within budget.
    budget_tolerance: Decimal = Decimal("-0.05")
    default_closer: str = "FP&A Team"
    # Lookups with at most this many rows are broadcast to every task; larger
    # ones are joined by shuffle.
    broadcast_row_limit: int = 2_000_000
    extra: dict = field(default_factory=dict)


DEFAULT = Settings()
