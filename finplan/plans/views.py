"""Staging tables and reports as SQL views that follow the stored tables.

The views are defined by SQL text that names the stored files, so every query sees the files that are there at that
moment; a view made of a DataFrame would keep the file list of its registration. Reports that share their input share a view of it.
"""

from __future__ import annotations

from datetime import timedelta

from finplan.config import Settings
from finplan.operators.reports import EBITDA_DEDUCTIONS
from finplan.sources.tables import Tables

#: ``n / d * 100``, exact and rounded half away from zero; NULL where d is 0.
PERCENT = """
CREATE OR REPLACE TEMPORARY FUNCTION percent_of(n DECIMAL(38,2), d DECIMAL(38,2)) RETURNS DECIMAL(18,2)
RETURN CAST(sign(n) * sign(d) * CAST((abs(n) * 20000 + abs(d)) div nullif(abs(d) * 2, 0) AS DECIMAL(20,0)) * 0.01BD AS DECIMAL(18,2))
"""
MONEY_COLUMNS = "CAST({} AS DECIMAL(18,2)) AS {}"


def _quoted(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _total(condition: str, name: str, amount: str = "actual_php") -> str:
    return MONEY_COLUMNS.format(f"sum(CASE WHEN {condition} THEN {amount} ELSE 0 END)", name)


def staging_views(tables: Tables, settings: Settings, as_of: str) -> dict[str, str]:
    """The text of each staging view. ``as_of`` is an SQL date, up to which unpaid invoices are counted."""
    stored = lambda name: f"parquet.`{tables.path(name)}`"
    return {
        "stg_gl_actuals": f"""
            SELECT journal_id, posting_date, fiscal_year, fiscal_month, gl_account, account_type, cost_center, subsidiary, debit_amount,
                   credit_amount, CAST(debit_amount - credit_amount AS DECIMAL(18,2)) AS net_amount, currency, 'ERP' AS entry_source, _loaded_at
            FROM {stored("gl_lines")} WHERE journal_id IS NOT NULL
            UNION ALL
            SELECT adjustment_id, posting_date, year(posting_date), month(posting_date), gl_account, NULL, cost_center, subsidiary,
                   CAST(if(amount > 0, amount, 0) AS DECIMAL(18,2)), CAST(if(amount < 0, -amount, 0) AS DECIMAL(18,2)),
                   amount, '{settings.reporting_currency}', 'EXCEL_UPLOAD', _loaded_at
            FROM {stored("gl_adjustments")}""",
        "stg_budget": f"""
            SELECT fiscal_year, fiscal_month, gl_account, account_type, cost_center, subsidiary, budget_amount AS budget_amount_php, scenario, version, _loaded_at
            FROM {stored("budget_lines")} WHERE budget_amount IS NOT NULL AND fiscal_year IS NOT NULL""",
        "stg_forecast": f"""
            SELECT fiscal_year, fiscal_month, gl_account, cost_center, subsidiary, forecast_amount AS forecast_amount_php, currency, scenario, version,
                   created_date, created_by, _loaded_at
            FROM {stored("forecast_lines")}
            WHERE forecast_amount IS NOT NULL AND fiscal_year IS NOT NULL AND version IN ({_quoted(settings.forecast_versions)})""",
        "stg_bank_statements": f"SELECT * EXCEPT (_source) FROM {stored('bank_txns')} WHERE bank_ref IS NOT NULL AND txn_date IS NOT NULL",
        "stg_manual_adjustments": f"""
            SELECT * EXCEPT (_source) FROM {stored("gl_adjustments")}
            WHERE adjustment_id IS NOT NULL AND adjustment_type IN ({_quoted(settings.adjustment_types)})""",
        "stg_employee_roster": f"SELECT * EXCEPT (_source) FROM {stored('roster')} WHERE employee_id IS NOT NULL",
        "stg_ap_ar": f"""
            SELECT invoice_id, doc_type, invoice_date, due_date, fiscal_year, fiscal_month, subsidiary, counterparty, amount_php, status, paid_date,
                   datediff(coalesce(paid_date, {as_of}), invoice_date) AS days_outstanding, _loaded_at
            FROM {stored("invoices")} WHERE invoice_id IS NOT NULL""",
        "stg_intercompany": f"""
            SELECT * EXCEPT (_source) FROM {stored("ic_postings")} WHERE intercompany_id IS NOT NULL AND from_subsidiary <> to_subsidiary""",
    }


def shared_views(tables: Tables, settings: Settings) -> dict[str, str]:
    """Views that several reports read: the subsidiaries, all lines with their keys, and bank lines with their period."""
    stored = lambda name: f"parquet.`{tables.path(name)}`"
    last = settings.calendar_start + timedelta(days=settings.calendar_days - 1)
    in_calendar = lambda day: f"{day} BETWEEN DATE '{settings.calendar_start}' AND DATE '{last}'"
    return {
        "report_subsidiaries": f"""
            SELECT subsidiary_code, min_by(subsidiary_name, cost_center_code) AS subsidiary_name FROM {stored("cost_centers")} GROUP BY subsidiary_code""",
        "report_lines": f"""
            WITH lines AS (
                SELECT 'actual' AS origin, NULL AS version, if({in_calendar("posting_date")}, year(posting_date), NULL) AS fiscal_year,
                       if({in_calendar("posting_date")}, month(posting_date), NULL) AS fiscal_month, gl_account, cost_center, subsidiary, net_amount AS amount, currency
                FROM stg_gl_actuals
                UNION ALL SELECT 'budget', version, fiscal_year, fiscal_month, gl_account, cost_center, subsidiary, budget_amount_php, NULL FROM stg_budget
                UNION ALL SELECT 'forecast', version, fiscal_year, fiscal_month, gl_account, cost_center, subsidiary, forecast_amount_php, NULL FROM stg_forecast
            )
            SELECT origin, l.version, l.fiscal_year, l.fiscal_month, gl_account_code, account_name, a.account_type, a.pnl_line, cost_center_code, department,
                   s.subsidiary_code, s.subsidiary_name,
                   CASE WHEN origin <> 'actual' THEN amount
                        ELSE CAST(round(amount * if(currency <=> '{settings.reporting_currency}', 1, coalesce(usd_php_rate, 1)), 2) AS DECIMAL(18,2))
                             * if(a.account_type = '{settings.revenue_account_type}', -1, 1) END AS amount,
                   -- A line without all its keys meets no line of another origin.
                   if(l.fiscal_year + l.fiscal_month IS NULL OR gl_account_code IS NULL OR cost_center_code IS NULL OR s.subsidiary_code IS NULL, origin, NULL) AS apart
            FROM lines l
            LEFT JOIN {stored("accounts")} a ON gl_account = gl_account_code AND a.is_active
            LEFT JOIN {stored("cost_centers")} c ON cost_center = cost_center_code
            LEFT JOIN report_subsidiaries s ON subsidiary = s.subsidiary_code
            LEFT JOIN {stored("fx_rates")} r ON r.fiscal_year = l.fiscal_year AND r.fiscal_month = l.fiscal_month""",
        "report_cash": f"""
            SELECT if({in_calendar("txn_date")}, year(txn_date), NULL) AS fiscal_year, if({in_calendar("txn_date")}, month(txn_date), NULL) AS fiscal_month,
                   subsidiary, cf_category, net_amount
            FROM stg_bank_statements""",
    }


def report_views(tables: Tables, settings: Settings) -> dict[str, str]:
    """The text of each report view, over the staging and shared views."""
    stored = lambda name: f"parquet.`{tables.path(name)}`"
    last = settings.calendar_start + timedelta(days=settings.calendar_days - 1)
    amount = lambda origin: MONEY_COLUMNS.format(f"coalesce(sum(amount) FILTER (WHERE origin = '{origin}'), 0)", f"{origin}_php")
    cash = [_total(f"cf_category = '{kind}'", f"{kind.lower()}_cf", "net_amount") for kind in ("Operating", "Investing", "Financing")]
    cash.append(MONEY_COLUMNS.format("sum(net_amount)", "net_cash_movement"))
    cell = "fiscal_year, fiscal_month, gl_account_code, cost_center_code, subsidiary_code, subsidiary_name"
    return {
        "rpt_variance_analysis": f"""
            WITH cells AS (
                SELECT fiscal_year, fiscal_month, md5(gl_account_code) AS account_key, gl_account_code, account_name, account_type, pnl_line,
                       cost_center_code, department, subsidiary_code, subsidiary_name, {amount("actual")}, {amount("budget")}, {amount("forecast")}
                FROM report_lines
                GROUP BY fiscal_year, fiscal_month, gl_account_code, account_name, account_type, pnl_line, cost_center_code, department, subsidiary_code, subsidiary_name, apart
            )
            SELECT *, CAST(actual_php - budget_php AS DECIMAL(18,2)) AS variance_vs_budget_php, CAST(actual_php - forecast_php AS DECIMAL(18,2)) AS variance_vs_forecast_php,
                   percent_of(actual_php - budget_php, abs(budget_php)) AS variance_pct_vs_budget
            FROM cells""",
        "rpt_pnl_summary": f"""
            WITH totals AS (
                SELECT fiscal_year, fiscal_month, subsidiary_code, subsidiary_name, {_total("account_type = 'Revenue'", "revenue")}, {_total("account_type = 'COGS'", "cogs")},
                       {_total("account_type = 'OpEx'", "opex")}, {_total("account_type = 'Finance Cost'", "finance_cost")}, {_total("account_type = 'Tax'", "tax_expense")}
                FROM rpt_variance_analysis GROUP BY fiscal_year, fiscal_month, subsidiary_code, subsidiary_name
            )
            SELECT fiscal_year, fiscal_month, subsidiary_code, subsidiary_name, revenue, cogs, CAST(revenue - cogs AS DECIMAL(18,2)) AS gross_profit, opex,
                   CAST(revenue - cogs - opex AS DECIMAL(18,2)) AS ebitda, finance_cost, tax_expense,
                   CAST(revenue - cogs - opex - finance_cost - tax_expense AS DECIMAL(18,2)) AS net_income
            FROM totals""",
        "rpt_cost_center_variance": """
            SELECT *, CAST(actual_php - budget_php AS DECIMAL(18,2)) AS variance_vs_budget_php, percent_of(actual_php - budget_php, abs(budget_php)) AS variance_pct_vs_budget
            FROM (SELECT fiscal_year, fiscal_month, cost_center_code, department, subsidiary_code, subsidiary_name,
                         CAST(sum(actual_php) AS DECIMAL(18,2)) AS actual_php, CAST(sum(budget_php) AS DECIMAL(18,2)) AS budget_php
                  FROM rpt_variance_analysis GROUP BY fiscal_year, fiscal_month, cost_center_code, department, subsidiary_code, subsidiary_name)""",
        "rpt_cash_flow_statement": f"""
            SELECT fiscal_year, fiscal_month, subsidiary_code, {", ".join(cash)}
            FROM report_cash JOIN report_subsidiaries ON subsidiary = subsidiary_code GROUP BY fiscal_year, fiscal_month, subsidiary_code""",
        "rpt_forecast_accuracy": f"""
            WITH forecasts AS (
                SELECT {cell}, version, CAST(sum(amount) AS DECIMAL(18,2)) AS forecast_php FROM report_lines WHERE origin = 'forecast' GROUP BY {cell}, version
            ), actuals AS (
                SELECT {cell}, sum(amount) AS amount FROM report_lines WHERE origin = 'actual' AND apart IS NULL GROUP BY {cell}
            ), errors AS (
                SELECT fiscal_year, fiscal_month, version AS forecast_version, subsidiary_code, f.subsidiary_name, CAST(coalesce(amount, 0) AS DECIMAL(18,2)) AS actual_php, forecast_php
                FROM forecasts f LEFT JOIN actuals USING (fiscal_year, fiscal_month, gl_account_code, cost_center_code, subsidiary_code)
            )
            SELECT *, CAST(actual_php - forecast_php AS DECIMAL(18,2)) AS forecast_error_php, percent_of(abs(actual_php - forecast_php), abs(forecast_php)) AS abs_pct_error
            FROM errors""",
        "rpt_subsidiary_consolidation": f"""
            WITH standalone AS (
                SELECT fiscal_year, fiscal_month, CAST(sum(revenue) AS DECIMAL(18,2)) AS standalone_revenue, CAST(sum(net_income) AS DECIMAL(18,2)) AS standalone_net_income
                FROM rpt_pnl_summary GROUP BY fiscal_year, fiscal_month
            ), charges AS (
                SELECT year(posting_date) AS fiscal_year, month(posting_date) AS fiscal_month, sum(amount_php) AS amount
                FROM stg_intercompany WHERE posting_date BETWEEN DATE '{settings.calendar_start}' AND DATE '{last}' GROUP BY 1, 2
            )
            SELECT s.fiscal_year, s.fiscal_month, standalone_revenue, standalone_net_income, CAST(coalesce(amount, 0) AS DECIMAL(18,2)) AS intercompany_eliminations_php,
                   CAST(standalone_revenue - coalesce(amount, 0) AS DECIMAL(18,2)) AS consolidated_revenue, standalone_net_income AS consolidated_net_income
            FROM standalone s LEFT JOIN charges c ON s.fiscal_year = c.fiscal_year AND s.fiscal_month = c.fiscal_month""",
        "rpt_executive_dashboard": f"""
            WITH latest AS (
                SELECT max(struct(fiscal_year, fiscal_month)) AS closed FROM {stored("period_locks")} WHERE period_status = 'CLOSED'
            ), profit AS (
                SELECT fiscal_year, fiscal_month, {_total("pnl_line = 'Net Revenue'", "revenue")}, {_total("pnl_line = 'COGS'", "cogs")},
                       {_total("pnl_line = 'Personnel Costs'", "personnel")}, {_total("pnl_line = 'Finance Costs'", "finance")}, {_total("pnl_line = 'Tax'", "tax")},
                       {_total(f"pnl_line IN ({_quoted(EBITDA_DEDUCTIONS)})", "costs")}, CAST(sum(budget_php) AS DECIMAL(18,2)) AS budget,
                       CAST(sum(forecast_php) AS DECIMAL(18,2)) AS forecast, CAST(sum(variance_vs_budget_php) AS DECIMAL(18,2)) AS variance
                FROM rpt_variance_analysis JOIN latest ON fiscal_year = closed.fiscal_year AND fiscal_month = closed.fiscal_month GROUP BY fiscal_year, fiscal_month
            ), cash AS (
                SELECT fiscal_year, fiscal_month, {", ".join(cash)} FROM report_cash GROUP BY fiscal_year, fiscal_month
            )
            SELECT p.fiscal_year, p.fiscal_month, revenue AS total_revenue, cogs AS total_cogs, CAST(revenue - cogs AS DECIMAL(18,2)) AS gross_profit,
                   percent_of(revenue - cogs, revenue) AS gross_margin_pct, CAST(revenue - costs AS DECIMAL(18,2)) AS ebitda, percent_of(revenue - costs, revenue) AS ebitda_margin_pct,
                   personnel AS personnel_costs, finance AS finance_costs, CAST(revenue - costs - finance - tax AS DECIMAL(18,2)) AS net_income,
                   percent_of(revenue - costs - finance - tax, revenue) AS net_margin_pct, budget AS total_budget, forecast AS total_forecast, variance AS total_variance_vs_budget,
                   percent_of(variance, abs(budget)) AS variance_pct_vs_budget, operating_cf, investing_cf, financing_cf, net_cash_movement,
                   CASE sign(revenue - costs - finance - tax) WHEN 1 THEN 'PROFITABLE' WHEN 0 THEN 'BREAK-EVEN' ELSE 'LOSS' END AS profitability_status,
                   if(operating_cf > 0, 'POSITIVE', 'NEGATIVE') AS operating_cf_status,
                   CASE WHEN variance >= 0 THEN 'ON-BUDGET' WHEN budget <> 0 AND variance >= {settings.budget_tolerance} * abs(budget) THEN 'WITHIN-5%' ELSE 'OVER-BUDGET' END AS budget_status
            FROM profit p LEFT JOIN cash c ON p.fiscal_year = c.fiscal_year AND p.fiscal_month = c.fiscal_month""",
    }
