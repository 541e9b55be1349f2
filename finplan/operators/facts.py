"""Facts of the star schema.

Every lookup is a LEFT join: an unknown or NULL code keeps its row and gets a
NULL key.  All lookups are small and broadcast (see ``lookups``), so building
a fact is a single pipelined scan of its feed with no shuffle; the fact keeps
its staging row count exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finplan.config import DEFAULT, Settings
from finplan.functions.keys import md5_key, surrogate_key
from finplan.functions.money import MONEY, RATE, convert
from finplan.operators.dimensions import (
    SCENARIO_ACTUAL,
    SCENARIO_BUDGET,
    SCENARIO_FORECAST,
    Dimensions,
    fiscal_period,
    scenario_key,
)
from finplan.operators.lookups import bounded, left_lookup

CELL = ("fiscal_year", "fiscal_month", "account_key", "cost_center_key", "subsidiary_key")


def with_period(df: DataFrame, dims: Dimensions, date_col: str) -> DataFrame:
    """Add ``date_key``, ``fiscal_year``, ``fiscal_month`` of the date spine row for a date.

    Dates outside the spine get NULLs.  Any period columns the input already
    has are replaced.  The spine's own rule (``fiscal_period``) is applied to
    the date directly, which gives the same values as joining the spine
    without a join.
    """
    settings = dims.settings
    d = F.col(date_col)
    fy, fm = fiscal_period(d, settings.calendar_start, settings.calendar_days)
    return df.withColumns({"date_key": F.when(fy.isNotNull(), d), "fiscal_year": fy, "fiscal_month": fm})


def monthly_rates(fx: DataFrame) -> DataFrame:
    """One USD rate per fiscal period (copies of a period's row collapse)."""
    return bounded(
        fx.groupBy(F.col("fiscal_year").alias("_fx_y"), F.col("fiscal_month").alias("_fx_m")).agg(
            F.max("usd_php_rate").alias("_fx_rate")
        )
    )


def _with_rate_and_sign(ledger: DataFrame, dims: Dimensions, fx: DataFrame) -> DataFrame:
    rates = monthly_rates(fx)
    out = ledger.join(
        rates,
        (ledger["fiscal_year"] == rates["_fx_y"]) & (ledger["fiscal_month"] == rates["_fx_m"]),
        "left",
    ).drop("_fx_y", "_fx_m")
    return left_lookup(
        out, dims.account, [("gl_account", "gl_account_code")], ["account_key", "sign_convention"], prefix="_a_"
    )


def _converted(rate: Column) -> Column:
    sign = F.coalesce(F.col("sign_convention"), F.lit(1))
    return convert(F.col("net_amount"), rate, sign)


def lenient_rate(settings: Settings = DEFAULT) -> Column:
    """Rate 1 for the reporting currency, else the period's USD rate, else 1.

    Any other code, a lower-case peso code or a NULL currency included, takes
    the USD rate; a period without a rate silently converts at 1.
    """
    one = F.lit(1).cast(RATE)
    return F.when(F.col("currency") == settings.reporting_currency, one).otherwise(
        F.coalesce(F.col("_fx_rate"), one)
    )


def strict_rate(settings: Settings = DEFAULT) -> Column:
    """Rate 1 for the reporting currency, the period's rate for USD, else NULL."""
    one = F.lit(1).cast(RATE)
    return F.when(F.col("currency") == settings.reporting_currency, one).when(
        F.col("currency") == settings.rate_currency, F.col("_fx_rate")
    )


def to_reporting_currency(
    stg_gl: DataFrame, dims: Dimensions, fx: DataFrame, strict: bool = False, settings: Settings = DEFAULT
) -> DataFrame:
    """Ledger net amounts in pesos, rounded per line, with the revenue sign flip.

    ``strict=False`` follows the ledger's long-standing rule (any foreign code
    at the USD rate, missing rates at 1); ``strict=True`` converts only pesos
    and dollars with a known rate and leaves NULL for everything else, so the
    not-null checks surface unconvertible lines.
    """
    converted = with_reporting_amount(stg_gl, dims, fx, strict, settings)
    return converted.select("journal_id", "posting_date", "currency", "net_amount", "net_amount_php")


def with_reporting_amount(
    stg_gl: DataFrame, dims: Dimensions, fx: DataFrame, strict: bool = False, settings: Settings = DEFAULT
) -> DataFrame:
    """The ledger with the fiscal period of its posting date, ``reporting_rate`` and ``net_amount_php``."""
    ledger = _with_rate_and_sign(with_period(stg_gl, dims, "posting_date"), dims, fx)
    rate = strict_rate(settings) if strict else lenient_rate(settings)
    return ledger.withColumns({"reporting_rate": rate, "net_amount_php": _converted(rate)})


def fct_gl_actuals(stg_gl: DataFrame, dims: Dimensions, fx: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The actuals fact: one row per unified ledger line, amounts in pesos."""
    ledger = with_period(stg_gl, dims, "posting_date")
    ledger = _with_rate_and_sign(ledger, dims, fx)
    ledger = left_lookup(ledger, dims.cost_center, [("cost_center", "cost_center_code")], ["cost_center_key"], "_c_")
    ledger = left_lookup(ledger, dims.subsidiary, [("subsidiary", "subsidiary_code")], ["subsidiary_key"], "_s_")
    return ledger.select(
        "journal_id",
        "date_key",
        "fiscal_year",
        "fiscal_month",
        "account_key",
        "cost_center_key",
        "subsidiary_key",
        scenario_key(*SCENARIO_ACTUAL).alias("scenario_key"),
        "debit_amount",
        "credit_amount",
        "net_amount",
        "currency",
        _converted(lenient_rate(settings)).alias("net_amount_php"),
        "entry_source",
        "_loaded_at",
    )


def _plan_fact(stg: DataFrame, dims: Dimensions, amount: str, scenario_type: str, key_name: str) -> DataFrame:
    keyed = left_lookup(stg, dims.account, [("gl_account", "gl_account_code")], ["account_key"], "_a_")
    keyed = left_lookup(keyed, dims.cost_center, [("cost_center", "cost_center_code")], ["cost_center_key"], "_c_")
    keyed = left_lookup(keyed, dims.subsidiary, [("subsidiary", "subsidiary_code")], ["subsidiary_key"], "_s_")
    return keyed.select(
        surrogate_key("fiscal_year", "fiscal_month", "gl_account", "cost_center", "subsidiary", "version").alias(
            key_name
        ),
        "fiscal_year",
        "fiscal_month",
        "account_key",
        "cost_center_key",
        "subsidiary_key",
        scenario_key(scenario_type, F.col("version")).alias("scenario_key"),
        amount,
        "version",
    )


def fct_budget(stg_budget: DataFrame, dims: Dimensions) -> DataFrame:
    """The budget fact: a cell key, dimension keys and the budget scenario per version."""
    return _plan_fact(stg_budget, dims, "budget_amount_php", SCENARIO_BUDGET, "budget_key")


def fct_forecast(stg_forecast: DataFrame, dims: Dimensions) -> DataFrame:
    """The forecast fact: as the budget fact, under the reforecast scenario."""
    return _plan_fact(stg_forecast, dims, "forecast_amount_php", SCENARIO_FORECAST, "forecast_key")


def cash_account(settings: Settings = DEFAULT) -> Column:
    """Ledger account code a bank line books against, by cash-flow category."""
    expr = None
    for category, account in settings.cash_accounts:
        cond = F.col("cf_category") == category
        expr = F.when(cond, account) if expr is None else expr.when(cond, account)
    return expr.otherwise(settings.default_cash_account)


def fct_cash_flow(stg_bank: DataFrame, dims: Dimensions, settings: Settings = DEFAULT) -> DataFrame:
    """The cash fact: bank lines with period, subsidiary and a mapped account.

    Amounts stay in the bank's figures: debit is outflow, credit inflow, and
    the feed's net is the net cash movement.  Treasury accounts of the group
    entity find no subsidiary and keep a NULL key.
    """
    bank = with_period(stg_bank, dims, "txn_date")
    bank = left_lookup(bank, dims.subsidiary, [("subsidiary", "subsidiary_code")], ["subsidiary_key"], "_s_")
    bank = bank.withColumn("_cash_account", cash_account(settings))
    bank = left_lookup(bank, dims.account, [("_cash_account", "gl_account_code")], ["account_key"], "_a_")
    return bank.select(
        "bank_ref",
        "date_key",
        "fiscal_year",
        "fiscal_month",
        "subsidiary_key",
        "account_key",
        F.col("debit_amount").alias("outflow_php"),
        F.col("credit_amount").alias("inflow_php"),
        F.col("net_amount").alias("net_cash_php"),
        "cf_category",
        "_loaded_at",
    )


def fct_ap_ar(stg_ap_ar: DataFrame, dims: Dimensions) -> DataFrame:
    """Payables and receivables with signed amounts (payables negative)."""
    fy, _ = fiscal_period(F.col("invoice_date"), dims.settings.calendar_start, dims.settings.calendar_days)
    inv = stg_ap_ar.withColumn("date_key", F.when(fy.isNotNull(), F.col("invoice_date")))
    inv = left_lookup(inv, dims.subsidiary, [("subsidiary", "subsidiary_code")], ["subsidiary_key"], "_s_")
    amount = F.col("amount_php")
    return inv.select(
        md5_key("invoice_id").alias("ap_ar_key"),
        "invoice_id",
        "doc_type",
        F.col("date_key").alias("invoice_date_key"),
        "fiscal_year",
        "fiscal_month",
        "subsidiary_key",
        "counterparty",
        "amount_php",
        F.when(F.col("doc_type") == "AP", -amount).otherwise(amount).cast(MONEY).alias("signed_amount_php"),
        "status",
        "due_date",
        "paid_date",
        "days_outstanding",
        "_loaded_at",
    )


def fct_intercompany(stg_ic: DataFrame, dims: Dimensions) -> DataFrame:
    """Intercompany charges with period and both subsidiaries' keys."""
    ic = with_period(stg_ic, dims, "posting_date")
    ic = left_lookup(ic, dims.subsidiary, [("from_subsidiary", "subsidiary_code")], ["subsidiary_key"], "_f_")
    ic = ic.withColumnRenamed("subsidiary_key", "from_subsidiary_key")
    ic = left_lookup(ic, dims.subsidiary, [("to_subsidiary", "subsidiary_code")], ["subsidiary_key"], "_t_")
    ic = ic.withColumnRenamed("subsidiary_key", "to_subsidiary_key")
    return ic.select(
        "intercompany_id",
        "date_key",
        "fiscal_year",
        "fiscal_month",
        "from_subsidiary_key",
        "to_subsidiary_key",
        "ic_type",
        "amount_php",
        "_loaded_at",
    )
