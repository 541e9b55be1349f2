"""Named jobs over one folder of stored tables.

Each job is a function ``(spark, root) -> DataFrame``: it reads the feed and
lookup tables under ``root`` and returns its result lazily (writers return
what they wrote, read back).  Run-specific values such as the statement date
live in one ``RunParameters`` object; the defaults describe the January 2027
close of the 2025-2026 plan cycle.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark.sql import DataFrame, SparkSession

from finplan.config import DEFAULT, Settings
from finplan.functions.timestamps import ntz
from finplan.operators import analytics as A
from finplan.operators import close as C
from finplan.operators import facts as X
from finplan.operators import history as H
from finplan.operators import matching as M
from finplan.operators import outlook as O
from finplan.operators import planning as P
from finplan.operators import quality as Q
from finplan.operators import reconciliation as RC
from finplan.operators import receivables as AR
from finplan.operators import treasury as B
from finplan.operators import workforce as W
from finplan.operators import incremental as I
from finplan.plans import control
from finplan.plans import core as CORE
from finplan.plans import incremental as L
from finplan.plans import refresh as RF
from finplan.plans.star import Star
from finplan.plans.periods import PeriodTable
from finplan.plans.storage import VersionedTable, run_folder, write_table
from finplan.sources import csv_feeds as CSV
from finplan.streaming import facts as SF


@dataclass(frozen=True)
class RunParameters:
    """Values one close run is executed with."""

    as_of: date = date(2027, 1, 1)
    loaded_at: datetime = datetime(2027, 1, 5, 6, 0, 0)
    dashboard_period: tuple[int, int] = (2026, 1)
    lock_years: tuple[int, ...] = (2024, 2025, 2026, 2027)
    close_year: int = 2026
    close_month: int = 4
    close_on: date = date(2026, 5, 9)
    closed_by: str = "Ma. Concepción D'Angelo"
    phase_years: tuple[int, ...] = (2025, 2026)
    phase_base_period: tuple[int, int] = (2025, 1)
    phase_base_version: str = "v1.0"
    outlook_year: int = 2026
    #: First month of the statistical baseline forecast.
    baseline_start: date = date(2026, 7, 1)
    #: Day from which payments are forecast; what was loaded later is not known to the forecast.
    payments_from: date = date(2026, 7, 1)
    incremental_cut: datetime = datetime(2026, 1, 1)
    upsert_batch_end: datetime = datetime(2026, 2, 1)
    #: Load times from which the ledger fact has other columns.
    layout_changes: tuple[datetime, datetime] = (datetime(2026, 1, 1), datetime(2026, 7, 1))
    settings: Settings = DEFAULT
    #: Folder in which writers keep their tables between runs; without one, each run starts afresh.
    target: str | None = None


RUN = RunParameters()


def target_folder(spark: SparkSession, job: str, params: RunParameters) -> str:
    """Where ``job`` keeps its tables."""
    return f"{params.target.rstrip('/')}/{job}" if params.target else run_folder(spark, job)


def star(spark: SparkSession, root: str, params: RunParameters = RUN) -> Star:
    """The lazy star schema over ``root`` with this run's parameters."""
    return Star(spark, root, params.settings, params.as_of)


# staging
def stg_gl_actuals(spark: SparkSession, root: str) -> DataFrame:
    """One actuals ledger from ERP lines (with a journal id, net recomputed) and all manual adjustments."""
    return star(spark, root).stg_gl_actuals


def stg_budget(spark: SparkSession, root: str) -> DataFrame:
    """Budget lines with an amount and a year, amount renamed to pesos."""
    return star(spark, root).stg_budget


def stg_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast lines of the valid reforecast versions with an amount and a year."""
    return star(spark, root).stg_forecast


def stg_bank_statements(spark: SparkSession, root: str) -> DataFrame:
    """Bank lines with a reference and a date; resends kept."""
    return star(spark, root).stg_bank_statements


def stg_manual_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Identified manual adjustments of the accepted types."""
    return star(spark, root).stg_manual_adjustments


def stg_employee_roster(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows with an employee id."""
    return star(spark, root).stg_employee_roster


def stg_ap_ar(spark: SparkSession, root: str) -> DataFrame:
    """Invoices with an id and their days outstanding as of the run's statement date."""
    return star(spark, root).stg_ap_ar


def stg_intercompany(spark: SparkSession, root: str) -> DataFrame:
    """Intercompany charges with an id between two different companies."""
    return star(spark, root).stg_intercompany


# dimensions
def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The daily date spine with calendar, fiscal and lock fields."""
    return star(spark, root).dims.date


def dim_account(spark: SparkSession, root: str) -> DataFrame:
    """Active accounts with surrogate keys and the revenue sign flip."""
    return star(spark, root).dims.account


def dim_cost_center(spark: SparkSession, root: str) -> DataFrame:
    """Every cost center, flagging the shared-service center."""
    return star(spark, root).dims.cost_center


def dim_subsidiary(spark: SparkSession, root: str) -> DataFrame:
    """One row per subsidiary code of the cost-center hierarchy."""
    return star(spark, root).dims.subsidiary


def dim_scenario(spark: SparkSession, root: str) -> DataFrame:
    """Scenarios present in actuals, budget and forecast, with their first load date."""
    return star(spark, root).dim_scenario


def dim_employee(spark: SparkSession, root: str) -> DataFrame:
    """Employees with cost-center and subsidiary keys and annual base pay."""
    return star(spark, root).dim_employee


# facts
def fct_gl_actuals(spark: SparkSession, root: str) -> DataFrame:
    """The actuals fact: ledger lines with keys and amounts in pesos."""
    return star(spark, root).fct_gl_actuals


def fct_budget(spark: SparkSession, root: str) -> DataFrame:
    """The budget fact with cell keys and the budget scenario."""
    return star(spark, root).fct_budget


def fct_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The forecast fact with cell keys and the reforecast scenario."""
    return star(spark, root).fct_forecast


def fct_cash_flow(spark: SparkSession, root: str) -> DataFrame:
    """The cash fact: bank lines with period, subsidiary and a mapped account."""
    return star(spark, root).fct_cash_flow


def fct_ap_ar(spark: SparkSession, root: str) -> DataFrame:
    """Payables and receivables with signed amounts and days outstanding."""
    return star(spark, root).fct_ap_ar


def fct_intercompany(spark: SparkSession, root: str) -> DataFrame:
    """Intercompany charges with period and both companies' keys."""
    return star(spark, root).fct_intercompany


def to_reporting_currency(spark: SparkSession, root: str) -> DataFrame:
    """Ledger net amounts in pesos by the lenient rule (USD rate for any foreign code, 1 when missing)."""
    s = star(spark, root)
    return X.to_reporting_currency(s.stg_gl_actuals, s.dims, s.tables.fx_rates, False, s.settings)


def strict_fx_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Ledger net amounts in pesos only where pesos or a known USD rate apply; NULL otherwise."""
    s = star(spark, root)
    return X.to_reporting_currency(s.stg_gl_actuals, s.dims, s.tables.fx_rates, True, s.settings)


# reports
def rpt_variance_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Actual, budget and forecast side by side per period, account, cost center and subsidiary."""
    return star(spark, root).rpt_variance_analysis


def variance_latest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The variance report counting only each cell's latest reforecast version."""
    return star(spark, root).variance("latest")


def rpt_pnl_summary(spark: SparkSession, root: str) -> DataFrame:
    """Profit and loss waterfall per period and subsidiary."""
    return star(spark, root).rpt_pnl_summary


def rpt_cost_center_variance(spark: SparkSession, root: str) -> DataFrame:
    """Actual against budget per period, cost center and subsidiary."""
    return star(spark, root).rpt_cost_center_variance


def rpt_cash_flow_statement(spark: SparkSession, root: str) -> DataFrame:
    """Cash movement by category per period and subsidiary."""
    return star(spark, root).rpt_cash_flow_statement


def rpt_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Error of each reforecast version against actuals per forecast cell."""
    return star(spark, root).rpt_forecast_accuracy


def rpt_subsidiary_consolidation(spark: SparkSession, root: str) -> DataFrame:
    """Group revenue and net income per period after intercompany eliminations."""
    return star(spark, root).rpt_subsidiary_consolidation


def dashboard(spark: SparkSession, root: str, period: tuple[int, int] | None) -> DataFrame:
    """Executive dashboard for ``period``, or for the latest closed period when None.

    The latest closed period is a single (year, month) pair; it is fetched
    first so the period filter can be pushed into every fact scan.  With no
    closed period the result is empty.
    """
    s = star(spark, root)
    if period is None:
        row = C.latest_closed_period(s.tables.period_locks).first()
        if row is None:
            return s.rpt_executive_dashboard
        period = (int(row["fiscal_year"]), int(row["fiscal_month"]))
    return s.executive_dashboard(period)


def rpt_executive_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Group KPIs and status flags for the latest closed period."""
    return dashboard(spark, root, None)


def executive_dashboard_for_period(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """The executive dashboard for the run's chosen period."""
    return dashboard(spark, root, params.dashboard_period)


# period close
def latest_closed_period(spark: SparkSession, root: str) -> DataFrame:
    """The latest closed fiscal period, compared as a year-month pair."""
    return C.latest_closed_period(star(spark, root).tables.period_locks)


def late_posting_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per closed period and account type, the lines and pesos posted after the close."""
    s = star(spark, root)
    return C.late_posting_impact(s.fct_gl_actuals, s.tables.period_locks, s.dims.account)


def late_postings(spark: SparkSession, root: str) -> DataFrame:
    """Per closed period, ledger lines loaded after its close date."""
    s = star(spark, root)
    return C.late_postings(s.fct_gl_actuals, s.tables.period_locks)




# follow-up analyses
def gross_profit_alerts(spark: SparkSession, root: str) -> DataFrame:
    """P&L rows with negative gross profit, for escalation."""
    return A.gross_profit_alerts(star(spark, root).rpt_pnl_summary)


def missing_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-currency ledger lines whose period has no USD rate."""
    s = star(spark, root)
    return A.missing_fx_rates(s.stg_gl_actuals, s.dims, s.tables.fx_rates, s.settings)


def unmapped_postings(spark: SparkSession, root: str) -> DataFrame:
    """Ledger codes that find no account, cost center or subsidiary."""
    s = star(spark, root)
    return A.unmapped_postings(s.stg_gl_actuals, s.dims)


def pnl_year_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date revenue, gross profit, EBITDA and net income per subsidiary."""
    return A.pnl_year_to_date(star(spark, root).rpt_pnl_summary)


def reconcile_report_totals(spark: SparkSession, root: str) -> DataFrame:
    """Variance-report totals against fact totals per period and measure."""
    s = star(spark, root)
    return A.reconcile_report_totals(s.fct_gl_actuals, s.fct_budget, s.fct_forecast, s.rpt_variance_analysis)


def budget_utilization_ytd(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date actual against year-to-date budget per subsidiary and account type."""
    return A.budget_utilization_ytd(star(spark, root).rpt_variance_analysis)


def intercompany_by_pair(spark: SparkSession, root: str) -> DataFrame:
    """Intercompany charges per period and pair of companies."""
    s = star(spark, root)
    return A.intercompany_by_pair(s.fct_intercompany, s.dims)


def forecast_bias(spark: SparkSession, root: str) -> DataFrame:
    """Signed error of each reforecast version per subsidiary."""
    return A.forecast_bias(star(spark, root).rpt_forecast_accuracy)


# treasury
def classify_bank_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Debit, credit, net and cash-flow category of bank lines from amount and direction."""
    return B.classify_bank_transactions(star(spark, root).tables.bank_txns)


def bank_running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Each bank account's balance after every line, from zero."""
    return B.bank_running_balance(star(spark, root).stg_bank_statements)


def daily_cash_position(spark: SparkSession, root: str) -> DataFrame:
    """Daily inflow, outflow and closing position per bank account."""
    return B.daily_cash_position(star(spark, root).stg_bank_statements)


# payables and receivables
def ap_ar_ageing(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """Open payables and receivables by past-due bucket per subsidiary."""
    return AR.ap_ar_ageing(star(spark, root, params).stg_ap_ar, params.as_of)


def average_days_outstanding(spark: SparkSession, root: str) -> DataFrame:
    """Mean days outstanding per subsidiary, document type and invoice month."""
    return AR.average_days_outstanding(star(spark, root).stg_ap_ar)


def approx_distinct_counterparties(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct counterparties per subsidiary and document type."""
    return AR.approx_distinct_counterparties(star(spark, root).tables.invoices)


def approx_days_outstanding_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile days outstanding."""
    return AR.approx_days_outstanding_quantiles(star(spark, root).stg_ap_ar)


# workforce
def headcount_by_cost_center(spark: SparkSession, root: str) -> DataFrame:
    """Headcount by status and active base pay per cost center and subsidiary."""
    return W.headcount_by_cost_center(star(spark, root).stg_employee_roster)


def personnel_cost_variance(spark: SparkSession, root: str) -> DataFrame:
    """Booked personnel cost against roster pay per cost center and month."""
    s = star(spark, root)
    first = s.settings.calendar_start
    last = s.dims.calendar_end.replace(day=1)
    return W.personnel_cost_variance(s.fct_gl_actuals, s.stg_employee_roster, s.dims, first, last)


# planning
def phase_budget(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """The January plan base of each account, cost center and subsidiary spread over the run's years."""
    s = star(spark, root, params)
    year, month = params.phase_base_period
    base = P.budget_base(s.tables.budget_lines, year, month, params.phase_base_version)
    return P.phase_budget(base, s.tables.accounts, params.phase_years, s.settings)


def fiscal_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The fiscal calendar for every year the lock table covers."""
    return P.fiscal_calendar_for(star(spark, root).tables.period_locks)


# data quality
def _rule_tables(s: Star):
    def get(name: str) -> DataFrame:
        return s.fct_gl_actuals if name == "fct_gl_actuals" else s.tables.table(name)

    return get


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the ledger's required columns."""
    return Q.without_rule_type(Q.evaluate(Q.NOT_NULL_RULES, _rule_tables(star(spark, root))))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated non-NULL values of the columns that must be unique."""
    return Q.without_rule_type(Q.evaluate(Q.UNIQUE_RULES, _rule_tables(star(spark, root))))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside each column's accepted list."""
    return Q.without_rule_type(Q.evaluate(Q.ACCEPTED_VALUE_RULES, _rule_tables(star(spark, root))))


def check_between(spark: SparkSession, root: str) -> DataFrame:
    """Values outside each column's inclusive range."""
    return Q.without_rule_type(Q.evaluate(Q.RANGE_RULES, _rule_tables(star(spark, root))))


def star_schema_checks(spark: SparkSession, root: str) -> DataFrame:
    """Integrity rules over the dimensions and facts: unique keys, filled keys, real months, known codes."""
    s = star(spark, root)
    return Q.evaluate(Q.STAR_RULES, lambda name: CORE.core_frame(s, name))


def report_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rules over the reports: periods and subsidiaries are filled, status flags are known."""
    s = star(spark, root)
    return Q.evaluate(Q.REPORT_RULES, lambda name: getattr(s, name))


def build_quality_report(s: Star) -> DataFrame:
    """Every rule's failure count plus the late-posting control, as one lazy report."""
    rules = Q.evaluate(Q.ALL_RULES, _rule_tables(s))
    return Q.quality_report(rules, C.late_postings(s.fct_gl_actuals, s.tables.period_locks))


def publish_quality_report(report: DataFrame, path: str, fail_on_violation: bool = False) -> DataFrame:
    """Write the report, then signal failure when any rule fails.

    The report is always written first, so a failed run still leaves the
    evidence; with ``fail_on_violation`` a failing rule raises
    ``DataQualityError`` after the write.
    """
    written = write_table(report.coalesce(1), path)
    failing = written.filter("failures > 0").count()
    if failing:
        log = report.sparkSession.sparkContext._jvm.org.apache.log4j.LogManager.getLogger("finplan.quality")
        log.warn(f"{failing} data-quality rules failed; report at {path}")
        if fail_on_violation:
            raise Q.DataQualityError(f"{failing} data-quality rules failed; report at {path}")
    return written


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every rule's failures and the late-posting control, written and returned."""
    report = build_quality_report(star(spark, root))
    return publish_quality_report(report, run_folder(spark, "quality_report"))


# reconciliations
def _latest_converted_ledger(s: Star) -> DataFrame:
    latest = RC.latest_or_unkeyed(s.stg_gl_actuals, "journal_id")
    return X.with_reporting_amount(latest, s.dims, s.tables.fx_rates, settings=s.settings)


def cash_to_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Bank net cash against the ledger's movement on cash in banks, per month and subsidiary."""
    s = star(spark, root)
    return RC.cash_to_ledger(s.stg_bank_statements, _latest_converted_ledger(s))


def budget_phasing_check(spark: SparkSession, root: str) -> DataFrame:
    """Every budget month against the seasonal spread of its January base."""
    s = star(spark, root)
    return RC.budget_phasing(s.stg_budget, s.tables.accounts)


def trial_balance(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """Monthly opening and closing balances per subsidiary and account over the plan cycle."""
    s = star(spark, root, params)
    return RC.trial_balance(_latest_converted_ledger(s), s.tables.accounts, min(params.phase_years), max(params.phase_years))


def bank_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Bank statement lines matched one to one with cash postings, and what is left on either side."""
    s = star(spark, root)
    return M.bank_reconciliation(s.stg_bank_statements, s.tables.cash_postings)


def intercompany_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Charges between companies against what the receiving company booked, per pair and month."""
    s = star(spark, root)
    return M.intercompany_reconciliation(s.stg_intercompany, s.tables.ic_receipts)


def mart_quality_report(spark: SparkSession, root: str, params: RunParameters = RUN, fail_on_violation: bool = False) -> DataFrame:
    """Every rule over fact keys and the seven reports, written and returned.

    The variance report is written first, since four other reports are built from it.
    """
    s = star(spark, root, params)
    folder = target_folder(spark, "mart_quality_report", params)
    s.rpt_variance_analysis = write_table(s.rpt_variance_analysis, folder + "/variance")
    report = Q.evaluate(Q.mart_rules(lambda name: getattr(s, name).columns), lambda name: getattr(s, name))
    return publish_quality_report(report, folder + "/report", fail_on_violation)


def source_quality_report(spark: SparkSession, root: str, params: RunParameters = RUN, fail_on_violation: bool = False) -> DataFrame:
    """Every rule over the feeds, the lock table and the staging tables, written and returned."""
    s = star(spark, root, params)
    table = lambda name: getattr(s, name) if name.startswith("stg_") else s.tables.table(name)
    report = Q.evaluate(Q.source_rules(lambda name: table(name).columns), table)
    return publish_quality_report(report, target_folder(spark, "source_quality_report", params) + "/report", fail_on_violation)


def balance_sheet(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """Month-end balance sheet per subsidiary, with the profit earned so far and what the ledger leaves unbalanced."""
    return RC.balance_sheet(trial_balance(spark, root, params), star(spark, root, params).tables.accounts)


def ledger_change_history(spark: SparkSession, root: str) -> DataFrame:
    """What changed, and when, on every ledger line that was sent again with other values."""
    tables = star(spark, root).tables
    return H.ledger_change_history(tables.gl_lines, tables.period_locks)


def variance_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Budget variance at every level from the group down to cost centers, with each unit's rank."""
    s = star(spark, root)
    return A.variance_drilldown(s.rpt_variance_analysis, s.tables.cost_centers)


def working_capital_by_month(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """Receivables and payables open at each month's end per subsidiary, with their days of sales and purchases."""
    s = star(spark, root, params)
    first, last = date(min(params.phase_years), 1, 1), date(max(params.phase_years), 12, 1)
    return AR.working_capital_by_month(s.stg_ap_ar, s.rpt_pnl_summary, first, last)


# outlook
def full_year_outlook(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """Actuals of closed months plus the latest forecast of the others, against the year's budget."""
    s = star(spark, root, params)
    return O.full_year_outlook(s.variance("latest"), s.tables.period_locks, params.outlook_year)


def scenario_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Profit and loss of actuals and of each budget and reforecast version, per period and subsidiary."""
    s = star(spark, root)
    facts = [(s.fct_gl_actuals, "net_amount_php"), (s.fct_budget, "budget_amount_php"), (s.fct_forecast, "forecast_amount_php")]
    return O.scenario_comparison(facts, s.dim_scenario, s.dims.account, s.dims.subsidiary)


def shared_service_allocation(spark: SparkSession, root: str) -> DataFrame:
    """The shared-service center's cost spread over subsidiaries by revenue, and what each still has to be charged."""
    s = star(spark, root)
    return O.shared_service_allocation(s.rpt_variance_analysis, s.settings)


def liquidity_forecast(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """Thirteen weeks of cash per subsidiary from bank positions and open invoices."""
    s = star(spark, root, params)
    return O.liquidity_forecast(s.stg_bank_statements, s.stg_ap_ar, params.as_of)


def payment_date_forecast(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """When each open invoice will be paid, learned from past payments."""
    return AR.payment_date_forecast(star(spark, root, params).stg_ap_ar, params.payments_from)


def baseline_pnl_forecast(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """A statistical forecast of revenue and costs per subsidiary, to hold against the reforecasts."""
    s = star(spark, root, params)
    return O.baseline_pnl_forecast(s.tables.gl_lines, s.tables.accounts, s.settings.calendar_start, params.baseline_start, settings=s.settings)


# period close writers
def seed_period_locks(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """Seed OPEN rows for the run's lock years into a copy of the lock table."""
    table = control.lock_table(spark, target_folder(spark, "period_locks", params), star(spark, root, params).tables.period_locks)
    return control.seed_locks(table, params.lock_years)


def close_period(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """Close the run's period in a copy of the lock table."""
    table = control.lock_table(spark, target_folder(spark, "period_locks", params), star(spark, root, params).tables.period_locks)
    return control.close_locked_period(table, params.close_year, params.close_month, params.close_on, params.closed_by)


# loads
def stamp_load(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """Manual adjustments stamped with their feed tag and the run's load time."""
    return CSV.stamp_load(star(spark, root, params).tables.gl_adjustments, "EXCEL_UPLOAD", params.loaded_at)


def incremental_rows(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """Ledger rows after the mark of a target holding the loads up to the run's cut-off."""
    gl = star(spark, root, params).tables.gl_lines
    cut = ntz(params.incremental_cut)
    mark = I.high_water_mark(gl.filter(F.col("_loaded_at") <= cut))
    return I.incremental_rows(gl, mark)


def _latest_ledger(gl: DataFrame, start, end) -> DataFrame:
    loaded = F.col("_loaded_at")
    window = gl
    if start is not None:
        window = window.filter(loaded >= ntz(start))
    window = window.filter(loaded < ntz(end))
    return I.latest_by_key(window, "journal_id")


def upsert_by_key(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """Merge January 2026's ledger loads into the ledger as loaded before 2026."""
    gl = star(spark, root, params).tables.gl_lines
    table = VersionedTable(spark, run_folder(spark, "upsert_by_key"))
    table.commit(_latest_ledger(gl, None, params.incremental_cut))
    batch = _latest_ledger(gl, params.incremental_cut, params.upsert_batch_end)
    I.check_batch_keys(batch, "journal_id")
    return table.commit(I.upsert_by_key(table.read(), batch, "journal_id"))


def sync_columns(spark: SparkSession, root: str) -> DataFrame:
    """The ledger projected onto a newer feed layout (no description, wider line, a reviewer)."""
    gl = star(spark, root).tables.gl_lines
    fields = [
        T.StructField(f.name, T.LongType() if f.name == "journal_line" else f.dataType)
        for f in gl.schema.fields
        if f.name != "description"
    ]
    fields.append(T.StructField("reviewer", T.StringType()))
    return I.sync_columns(gl, T.StructType(fields))


def full_refresh(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """Rebuild the budget fact whole and return it read back."""
    table = VersionedTable(spark, target_folder(spark, "fct_budget", params))
    return table.commit(star(spark, root).fct_budget)


#: Load times that the first run merges at once; even the smallest ledgers have more, so every load merges.
INCREMENTAL_BATCHES_PER_RUN = 64


def incremental_gl_load(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """The actuals fact kept current by merging each new load batch by journal id."""
    s = star(spark, root)
    folder = target_folder(spark, "fct_gl_actuals", params)

    def build(stg: DataFrame) -> DataFrame:
        return X.fct_gl_actuals(stg, s.dims, s.tables.fx_rates, s.settings)

    table = PeriodTable(spark, folder + "/table", "journal_id")
    return L.run_until_current(
        table, s.stg_gl_actuals, "journal_id", build, folder + "/rejects", INCREMENTAL_BATCHES_PER_RUN
    )


def evolving_gl_load(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """The actuals fact kept current while its columns change from run to run.

    The first run's rows don't say which ledger they come from; the last run's have no scenario and wider period numbers.
    """
    s = star(spark, root, params)
    table = PeriodTable(spark, target_folder(spark, "evolving_gl_actuals", params), "journal_id")
    fact = s.fct_gl_actuals.where("journal_id is not null")
    first, second = map(ntz, params.layout_changes)
    loaded = F.col("_loaded_at")
    wide = {c: F.col(c).cast("long") for c in ("fiscal_year", "fiscal_month")}
    L.merge_into_periods(table, fact.where(loaded < first).drop("entry_source"))
    L.merge_into_periods(table, fact.where((loaded >= first) & (loaded < second)))
    return L.merge_into_periods(table, fact.where(loaded >= second).drop("scenario_key").withColumns(wide))


PERIOD_REFRESH = (
    "run_date date, fiscal_year int, fiscal_month int, lines_added long, lines_removed long, lines_changed long, "
    "revenue decimal(18,2), net_income decimal(18,2)"
)


def incremental_period_refresh(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """What each monthly run changed in the stored ledger, and the profit of the periods it redid."""
    s = star(spark, root, params)
    folder = target_folder(spark, "period_refresh", params)
    ledger = PeriodTable(spark, f"{folder}/ledger", RF.KEY)
    lines = RF.stored_lines(s.stg_gl_actuals.where("journal_id is not null"), s.dims, s.tables.fx_rates, s.settings)
    last = lines.agg(F.max(RF.run_date(F.col("_loaded_at")))).first()[0]
    if last:
        RF.refresh_periods(ledger, f"{folder}/results", lines, last)
    if ledger.mark() is None:
        return spark.createDataFrame([], PERIOD_REFRESH)
    return spark.read.schema(PERIOD_REFRESH).parquet(f"{folder}/results").select(*T._parse_datatype_string(PERIOD_REFRESH).names)


def incremental_cash_load(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """The cash fact kept current by merging each new bank batch by reference."""
    s = star(spark, root)
    folder = target_folder(spark, "fct_cash_flow", params)

    def build(stg: DataFrame) -> DataFrame:
        return X.fct_cash_flow(stg, s.dims, s.settings)

    table = PeriodTable(spark, folder + "/table", "bank_ref")
    return L.run_until_current(
        table, s.stg_bank_statements, "bank_ref", build, folder + "/rejects", INCREMENTAL_BATCHES_PER_RUN
    )


def incremental_intercompany_load(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """The intercompany fact kept current by merging each new batch by id."""
    s = star(spark, root)
    folder = target_folder(spark, "fct_intercompany", params)

    def build(stg: DataFrame) -> DataFrame:
        return X.fct_intercompany(stg, s.dims)

    table = PeriodTable(spark, folder + "/table", "intercompany_id")
    return L.run_until_current(
        table, s.stg_intercompany, "intercompany_id", build, folder + "/rejects", INCREMENTAL_BATCHES_PER_RUN
    )


# streaming
#: Files of each feed that one micro-batch takes, so that a backlog is worked off in steps.
FILES_PER_MICRO_BATCH = 256


def stream_fact_upsert(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """Stream the ledger tables into the actuals fact and return the fact."""
    s = star(spark, root)
    folder = target_folder(spark, "stream_fact_upsert", params)
    query = SF.stream_fact_upsert(
        spark, f"{root}/gl_lines.parquet", f"{root}/gl_adjustments.parquet", s.dims, s.tables.fx_rates,
        folder + "/fact", folder + "/checkpoint", s.settings, max_files_per_trigger=FILES_PER_MICRO_BATCH,
    )
    query.awaitTermination()
    return PeriodTable(spark, folder + "/fact/table", "journal_id").read()


LATE_ALERTS = "journal_id string, entry_source string, fiscal_year int, fiscal_month int, _loaded_at timestamp_ntz, closed_date date"


def stream_late_posting_alerts(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """Stream the ledger tables through the late-posting check and return the alerts."""
    s = star(spark, root)
    folder = target_folder(spark, "late_posting_alerts", params)
    query = SF.stream_late_posting_alerts(
        spark, f"{root}/gl_lines.parquet", f"{root}/gl_adjustments.parquet", s.dims, s.tables.period_locks,
        folder + "/alerts", folder + "/checkpoint", max_files_per_trigger=FILES_PER_MICRO_BATCH,
    )
    query.awaitTermination()
    return spark.read.schema(LATE_ALERTS).parquet(folder + "/alerts")  # there are no files before the first feed file


# whole pipeline
def build_core_tables(spark: SparkSession, root: str, params: RunParameters = RUN) -> DataFrame:
    """Rebuild all dimensions and facts into a fresh run folder; return their row counts."""
    return CORE.build_core_tables(star(spark, root), target_folder(spark, "core", params))


def publish_report_views(spark: SparkSession, root: str) -> DataFrame:
    """Staging views and reports registered as SQL views, with their row counts."""
    return CORE.publish_report_views(star(spark, root))
