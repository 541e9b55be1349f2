"""Lazy star schema over one folder of feed and lookup tables.

``Star`` builds staging views, dimensions and facts on first use and hands out
the same lazy DataFrames afterwards, so a job that needs several reports gets
one Catalyst plan per report with shared, pruned scans.  Nothing is cached
or collected here.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finplan.config import DEFAULT, Settings
from finplan.operators import dimensions as D
from finplan.operators import facts as X
from finplan.operators import reports as R
from finplan.operators import staging as S
from finplan.sources.tables import Tables, read_tables


@dataclass
class Star:
    spark: SparkSession
    root: str
    settings: Settings = DEFAULT
    as_of: date | None = None
    paths: dict[str, str] | None = None
    #: ``report_lines`` once they are stored; the reports made of them then start there.
    stored_lines: DataFrame | None = None
    tables: Tables = field(init=False)

    def __post_init__(self) -> None:
        self.tables = read_tables(self.spark, self.root, self.paths)

    # staging
    @cached_property
    def stg_gl_actuals(self) -> DataFrame:
        return S.stg_gl_actuals(self.tables.gl_lines, self.tables.gl_adjustments)

    @cached_property
    def stg_budget(self) -> DataFrame:
        return S.stg_budget(self.tables.budget_lines)

    @cached_property
    def stg_forecast(self) -> DataFrame:
        return S.stg_forecast(self.tables.forecast_lines, self.settings)

    @cached_property
    def stg_bank_statements(self) -> DataFrame:
        return S.stg_bank_statements(self.tables.bank_txns)

    @cached_property
    def stg_manual_adjustments(self) -> DataFrame:
        return S.stg_manual_adjustments(self.tables.gl_adjustments, self.settings)

    @cached_property
    def stg_employee_roster(self) -> DataFrame:
        return S.stg_employee_roster(self.tables.roster)

    @cached_property
    def stg_ap_ar(self) -> DataFrame:
        return S.stg_ap_ar(self.tables.invoices, self.as_of)

    @cached_property
    def stg_intercompany(self) -> DataFrame:
        return S.stg_intercompany(self.tables.ic_postings)

    # dimensions
    @cached_property
    def dims(self) -> D.Dimensions:
        t = self.tables
        return D.build_dimensions(self.spark, t.accounts, t.cost_centers, t.period_locks, self.settings)

    @cached_property
    def dim_scenario(self) -> DataFrame:
        return D.dim_scenario(self.stg_gl_actuals, self.stg_budget, self.stg_forecast)

    @cached_property
    def dim_employee(self) -> DataFrame:
        return D.dim_employee(self.stg_employee_roster, self.dims.cost_center, self.dims.subsidiary)

    # facts
    @cached_property
    def fct_gl_actuals(self) -> DataFrame:
        return X.fct_gl_actuals(self.stg_gl_actuals, self.dims, self.tables.fx_rates, self.settings)

    @cached_property
    def fct_budget(self) -> DataFrame:
        return X.fct_budget(self.stg_budget, self.dims)

    @cached_property
    def fct_forecast(self) -> DataFrame:
        return X.fct_forecast(self.stg_forecast, self.dims)

    @cached_property
    def fct_cash_flow(self) -> DataFrame:
        return X.fct_cash_flow(self.stg_bank_statements, self.dims, self.settings)

    @cached_property
    def fct_ap_ar(self) -> DataFrame:
        return X.fct_ap_ar(self.stg_ap_ar, self.dims)

    @cached_property
    def fct_intercompany(self) -> DataFrame:
        return X.fct_intercompany(self.stg_intercompany, self.dims)

    # reports
    @property
    def report_lines(self) -> DataFrame:
        return R.report_lines(
            self.stg_gl_actuals, self.stg_budget, self.stg_forecast, self.dims, self.tables.fx_rates, self.settings
        )

    def variance(self, forecast: str = "all") -> DataFrame:
        """The variance report in its fused plan: one union of the staged feeds,
        each lookup joined once, one aggregation."""
        cells = R.variance_cells_from_staging(
            self.stg_gl_actuals, self.stg_budget, self.stg_forecast, self.dims, self.tables.fx_rates, forecast,
            self.settings, self.stored_lines,
        )
        return R.rpt_variance_analysis(None, None, None, self.dims, forecast, cells=cells)

    @cached_property
    def rpt_variance_analysis(self) -> DataFrame:
        return self.variance("all")

    @cached_property
    def rpt_pnl_summary(self) -> DataFrame:
        return R.rpt_pnl_summary(self.rpt_variance_analysis)

    @cached_property
    def rpt_cost_center_variance(self) -> DataFrame:
        return R.rpt_cost_center_variance(self.rpt_variance_analysis)

    @cached_property
    def rpt_cash_flow_statement(self) -> DataFrame:
        return R.rpt_cash_flow_statement(self.fct_cash_flow, self.dims)

    @cached_property
    def rpt_forecast_accuracy(self) -> DataFrame:
        """Forecast accuracy in its fused plan (one union, lookups once, one aggregation)."""
        return R.forecast_accuracy_from_staging(
            self.stg_gl_actuals, self.stg_forecast, self.dims, self.tables.fx_rates, self.settings, self.stored_lines
        )

    @cached_property
    def rpt_subsidiary_consolidation(self) -> DataFrame:
        return R.rpt_subsidiary_consolidation(self.rpt_pnl_summary, self.fct_intercompany)

    def executive_dashboard(self, period: tuple[int, int]) -> DataFrame:
        """Dashboard for one period, with the period filter pushed into each scan.

        Ledger and bank rows are pre-filtered on their dates and budget and
        forecast rows on their period columns, so Parquet skips row groups of
        other months; the exact period test after the date lookup keeps the
        result identical to filtering the full report.
        """
        first, last = R.month_bounds(period)
        year, month = period
        t = self.tables
        gl = t.gl_lines.filter(F.col("posting_date").between(first, last))
        adj = t.gl_adjustments.filter(F.col("posting_date").between(first, last))
        stg_gl = S.stg_gl_actuals(gl, adj)
        in_period = (F.col("fiscal_year") == year) & (F.col("fiscal_month") == month)
        cells = R.variance_cells_from_staging(
            stg_gl,
            S.stg_budget(t.budget_lines.filter(in_period)),
            S.stg_forecast(t.forecast_lines.filter(in_period), self.settings),
            self.dims,
            t.fx_rates,
            "all",
            self.settings,
        ).filter(in_period)
        variance = R.rpt_variance_analysis(None, None, None, self.dims, cells=cells)
        bank = S.stg_bank_statements(t.bank_txns.filter(F.col("txn_date").between(first, last)))
        cash = X.fct_cash_flow(bank, self.dims, self.settings).filter(in_period)
        return R.rpt_executive_dashboard(variance, cash, period, self.settings)

    @cached_property
    def rpt_executive_dashboard(self) -> DataFrame:
        """The dashboard as one lazy plan (for views): the latest closed period
        is a one-row table semi-joined to the report, so the view follows the
        lock table on every query."""
        from finplan.operators.close import latest_closed_period

        latest = latest_closed_period(self.tables.period_locks)
        return R.rpt_executive_dashboard(self.rpt_variance_analysis, self.fct_cash_flow, latest, self.settings)
