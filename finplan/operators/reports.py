"""Management reports over the facts.

The variance report aligns actual, budget and forecast per cell.  Instead of
aggregating each fact and chaining two full outer joins (three shuffles plus
two join shuffles), the three sources are projected to one shape, unioned and
aggregated once: the aggregation combines map-side, so a hot cost center is
reduced inside each task before anything moves, and only one shuffle of
pre-aggregated cells remains.  Full-join semantics are kept exactly: cells
whose five parts are all non-NULL merge across sources, while a cell with a
NULL part stays one row per source (it is grouped with its source's tag).

Two entry points share that design: ``variance_cells`` over stored facts, and
``variance_cells_from_staging``, which starts from the staged feeds so that
each lookup runs once, over sums by code instead of all lines, and carries the
descriptive attributes through the aggregation instead of looking them up
again afterwards.  The forecast accuracy report has the same two forms.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finplan.config import DEFAULT, Settings
from finplan.functions.money import MONEY, convert, pct, sum_money_or_zero
from finplan.operators.dimensions import Dimensions
from finplan.operators.facts import CELL
from finplan.operators.lookups import left_lookup

MEASURES = ("actual_php", "budget_php", "forecast_php")
ACCOUNT_ATTRS = ("gl_account_code", "account_name", "account_type", "pnl_line")
CC_ATTRS = ("cost_center_code", "department")
SUB_ATTRS = ("subsidiary_code", "subsidiary_name")
ATTRS = ACCOUNT_ATTRS + CC_ATTRS + SUB_ATTRS


def _cell_rows(df: DataFrame, source: str, measure: str, amount: Column) -> DataFrame:
    any_null = None
    for c in CELL:
        isnull = F.col(c).isNull()
        any_null = isnull if any_null is None else any_null | isnull
    cols = [F.col(c) for c in CELL]
    cols.append(F.when(any_null, F.lit(source)).alias("_unmatched_source"))
    for m in MEASURES:
        cols.append((amount if m == measure else F.lit(None)).cast(MONEY).alias(m))
    return df.select(*cols)


def latest_version_forecast(fct_forecast: DataFrame) -> DataFrame:
    """Forecast per cell counting only the greatest version present in the cell.

    Versions compare as text ('RF3' > 'RF2' > 'RF1'); repeated rows of that
    version still add.
    """
    per_version = fct_forecast.groupBy(*CELL, "version").agg(F.sum("forecast_amount_php").alias("_amt"))
    return per_version.groupBy(*CELL).agg(F.max_by("_amt", "version").alias("forecast_amount_php"))


def variance_cells(
    fct_gl: DataFrame, fct_budget: DataFrame, fct_forecast: DataFrame, forecast: str = "all"
) -> DataFrame:
    """Actual, budget and forecast sums per cell, 0 where a source lacks the cell.

    ``forecast="all"`` adds every reforecast version of a cell (the report's
    historical definition); ``forecast="latest"`` counts only the latest one;
    any other value names the one version to count.
    """
    if forecast == "latest":
        fc = latest_version_forecast(fct_forecast)
    elif forecast == "all":
        fc = fct_forecast
    else:
        fc = fct_forecast.filter(F.col("version") == forecast)
    rows = (
        _cell_rows(fct_gl, "actual", "actual_php", F.col("net_amount_php"))
        .unionByName(_cell_rows(fct_budget, "budget", "budget_php", F.col("budget_amount_php")))
        .unionByName(_cell_rows(fc, "forecast", "forecast_php", F.col("forecast_amount_php")))
    )
    return rows.groupBy(*CELL, "_unmatched_source").agg(*[sum_money_or_zero(F.col(m)).alias(m) for m in MEASURES])


def _plan_lines(stg: DataFrame, source: str, amount: str) -> DataFrame:
    """Budget or forecast lines in the common line shape (amounts already in pesos)."""
    return stg.select(
        "fiscal_year", "fiscal_month", "gl_account", "cost_center", "subsidiary",
        F.lit(source).alias("_source"),
        (F.col("version") if source == "forecast" else F.lit(None).cast("string")).alias("version"),
        F.lit(None).cast("string").alias("currency"),
        F.col(amount).alias("_amount"),
    )


def staged_cell_lines(
    stg_gl: DataFrame,
    plans: list[DataFrame],
    dims: Dimensions,
    fx: DataFrame,
    settings: Settings,
    attributes: tuple[str, ...],
) -> DataFrame:
    """Ledger and plan amounts in one shape: cell keys, chosen attributes, source, version, peso amount.

    The ledger's period comes from the date spine's rule, and ledger amounts are
    converted per line exactly as in the actuals fact.  Then the lines are summed
    by their raw codes, so only these sums, not every line, go through the
    lookups; an account's sign is the same for all its lines and is applied to
    the sum.  Several rows can share a cell.  ``_unmatched_source`` holds the source
    when a cell part is NULL, so such cells never meet another source's.
    """
    from finplan.operators.dimensions import fiscal_period
    from finplan.operators.facts import lenient_rate, monthly_rates

    fy, fm = fiscal_period(F.col("posting_date"), settings.calendar_start, settings.calendar_days)
    rows = stg_gl.select(
        fy.alias("fiscal_year"), fm.alias("fiscal_month"), "gl_account", "cost_center", "subsidiary",
        F.lit("actual").alias("_source"), F.lit(None).cast("string").alias("version"), "currency",
        F.col("net_amount").alias("_amount"),
    )
    for plan in plans:
        rows = rows.unionByName(plan)
    rates = monthly_rates(fx)
    rows = rows.join(
        rates, (rows["fiscal_year"] == rates["_fx_y"]) & (rows["fiscal_month"] == rates["_fx_m"]), "left"
    )
    converted = convert(F.col("_amount"), lenient_rate(settings), F.lit(1))
    amount = F.when(F.col("_source") == "actual", converted).otherwise(F.col("_amount").cast(MONEY))
    codes = ["fiscal_year", "fiscal_month", "gl_account", "cost_center", "subsidiary"]
    rows = rows.groupBy(*codes, "_source", "version").agg(F.sum(amount).alias("_sum_php"))
    take = set(attributes)
    rows = left_lookup(
        rows, dims.account, [("gl_account", "gl_account_code")],
        ["account_key", "sign_convention", *[c for c in ACCOUNT_ATTRS if c in take]], "_a_",
    )
    rows = left_lookup(
        rows, dims.cost_center, [("cost_center", "cost_center_code")],
        ["cost_center_key", *[c for c in CC_ATTRS if c in take]], "_c_",
    )
    rows = left_lookup(
        rows, dims.subsidiary, [("subsidiary", "subsidiary_code")],
        ["subsidiary_key", *[c for c in SUB_ATTRS if c in take]], "_s_",
    )
    sign = F.when(F.col("_source") == "actual", F.col("sign_convention"))
    any_null = None
    for c in CELL:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    return rows.select(
        *CELL,
        *attributes,
        F.when(any_null, F.col("_source")).alias("_unmatched_source"),
        "_source",
        "version",
        (F.col("_sum_php") * F.coalesce(sign, F.lit(1))).alias("_amt"),
    )


def report_lines(
    stg_gl: DataFrame,
    stg_budget: DataFrame,
    stg_forecast: DataFrame,
    dims: Dimensions,
    fx: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Ledger, budget and forecast summed by code: what the variance and the forecast accuracy report are made of."""
    plans = [
        _plan_lines(stg_budget, "budget", "budget_amount_php"),
        _plan_lines(stg_forecast, "forecast", "forecast_amount_php"),
    ]
    return staged_cell_lines(stg_gl, plans, dims, fx, settings, ATTRS)


def variance_cells_from_staging(
    stg_gl: DataFrame,
    stg_budget: DataFrame,
    stg_forecast: DataFrame,
    dims: Dimensions,
    fx: DataFrame,
    forecast: str = "all",
    settings: Settings = DEFAULT,
    lines: DataFrame | None = None,
) -> DataFrame:
    """The cells of ``variance_cells``, computed straight from the staged feeds.

    The three feeds are brought to one shape, unioned and summed by their codes
    first, so each lookup is one join of these sums instead of one per fact; the
    descriptive attributes are functions of the keys, so grouping by them as
    well yields the same cells and spares a second round of lookups.  ``lines``
    are the stored ``report_lines`` of these feeds, which then aren't read again.
    """
    shaped = lines if lines is not None else report_lines(stg_gl, stg_budget, stg_forecast, dims, fx, settings)
    if forecast not in ("all", "latest"):
        shaped = shaped.filter((F.col("_source") != "forecast") | (F.col("version") == forecast))

    def measure(source: str, col: str = "_amt") -> Column:
        return F.coalesce(F.sum(F.when(F.col("_source") == source, F.col(col))), F.lit(0)).cast(MONEY)

    if forecast != "latest":
        return shaped.groupBy(*CELL, *ATTRS, "_unmatched_source").agg(
            measure("actual").alias("actual_php"),
            measure("budget").alias("budget_php"),
            measure("forecast").alias("forecast_php"),
        )
    per_version = shaped.groupBy(*CELL, *ATTRS, "_unmatched_source", "_source", "version").agg(
        F.sum("_amt").alias("_sum")
    )
    latest_fc = F.max_by(F.when(F.col("_source") == "forecast", F.col("_sum")), F.col("version"))
    return per_version.groupBy(*CELL, *ATTRS, "_unmatched_source").agg(
        measure("actual", "_sum").alias("actual_php"),
        measure("budget", "_sum").alias("budget_php"),
        F.coalesce(latest_fc, F.lit(0)).cast(MONEY).alias("forecast_php"),
    )


def rpt_variance_analysis(
    fct_gl: DataFrame,
    fct_budget: DataFrame,
    fct_forecast: DataFrame,
    dims: Dimensions,
    forecast: str = "all",
    cells: DataFrame | None = None,
) -> DataFrame:
    """Actual, budget and forecast side by side for every cell found in any of them.

    Account, cost-center and subsidiary attributes come from the dimensions
    by key; the subsidiary is the posting's own, not the cost center owner.
    ``cells`` may be given precomputed (``variance_cells_from_staging``);
    otherwise they are aggregated from the three facts.
    """
    if cells is None:
        cells = variance_cells(fct_gl, fct_budget, fct_forecast, forecast)
    if not set(ATTRS) <= set(cells.columns):
        cells = _with_attributes(cells, dims)
    return _variance_columns(cells)


def _with_attributes(cells: DataFrame, dims: Dimensions) -> DataFrame:
    cells = left_lookup(
        cells,
        dims.account,
        [("account_key", "account_key")],
        ["gl_account_code", "account_name", "account_type", "pnl_line"],
        "_a_",
    )
    cells = left_lookup(
        cells, dims.cost_center, [("cost_center_key", "cost_center_key")], ["cost_center_code", "department"], "_c_"
    )
    return left_lookup(
        cells, dims.subsidiary, [("subsidiary_key", "subsidiary_key")], ["subsidiary_code", "subsidiary_name"], "_s_"
    )


def _variance_columns(cells: DataFrame) -> DataFrame:
    actual, budget, fc = F.col("actual_php"), F.col("budget_php"), F.col("forecast_php")
    return cells.select(
        "fiscal_year",
        "fiscal_month",
        "account_key",
        "gl_account_code",
        "account_name",
        "account_type",
        "pnl_line",
        "cost_center_code",
        "department",
        "subsidiary_code",
        "subsidiary_name",
        "actual_php",
        "budget_php",
        "forecast_php",
        (actual - budget).cast(MONEY).alias("variance_vs_budget_php"),
        (actual - fc).cast(MONEY).alias("variance_vs_forecast_php"),
        pct(actual - budget, F.abs(budget)).alias("variance_pct_vs_budget"),
    )


def _bucket(col: str, value: str, measure: str = "actual_php") -> Column:
    return F.sum(F.when(F.col(col) == value, F.col(measure)).otherwise(F.lit(0))).cast(MONEY)


def rpt_pnl_summary(variance: DataFrame) -> DataFrame:
    """Profit and loss waterfall per period and subsidiary, bucketed by account type.

    "EBITDA" here is gross profit less operating expenses, depreciation
    included, as the group has always reported it (strictly an EBIT).
    """
    agg = variance.groupBy("fiscal_year", "fiscal_month", "subsidiary_code", "subsidiary_name").agg(
        _bucket("account_type", "Revenue").alias("revenue"),
        _bucket("account_type", "COGS").alias("cogs"),
        _bucket("account_type", "OpEx").alias("opex"),
        _bucket("account_type", "Finance Cost").alias("finance_cost"),
        _bucket("account_type", "Tax").alias("tax_expense"),
    )
    gp = (F.col("revenue") - F.col("cogs")).cast(MONEY)
    ebitda = (gp - F.col("opex")).cast(MONEY)
    return agg.select(
        "fiscal_year",
        "fiscal_month",
        "subsidiary_code",
        "subsidiary_name",
        "revenue",
        "cogs",
        gp.alias("gross_profit"),
        "opex",
        ebitda.alias("ebitda"),
        "finance_cost",
        "tax_expense",
        (ebitda - F.col("finance_cost") - F.col("tax_expense")).cast(MONEY).alias("net_income"),
    )


def rpt_cost_center_variance(variance: DataFrame) -> DataFrame:
    """Actual against budget per period, cost center and subsidiary.

    Revenue and cost are added together, as in the variance report's totals.
    """
    agg = variance.groupBy(
        "fiscal_year", "fiscal_month", "cost_center_code", "department", "subsidiary_code", "subsidiary_name"
    ).agg(
        F.sum("actual_php").cast(MONEY).alias("actual_php"),
        F.sum("budget_php").cast(MONEY).alias("budget_php"),
    )
    var = (F.col("actual_php") - F.col("budget_php")).cast(MONEY)
    return agg.select(
        "fiscal_year",
        "fiscal_month",
        "cost_center_code",
        "department",
        "subsidiary_code",
        "subsidiary_name",
        "actual_php",
        "budget_php",
        var.alias("variance_vs_budget_php"),
        pct(var, F.abs(F.col("budget_php"))).alias("variance_pct_vs_budget"),
    )


def _cash_bucket(category: str) -> Column:
    """The category's cash; NULL if the group has nothing but NULL amounts of this category."""
    return F.sum(F.when(F.col("cf_category") == category, F.col("net_cash_php")).otherwise(F.lit(0))).cast(MONEY)


def rpt_cash_flow_statement(fct_cash: DataFrame, dims: Dimensions) -> DataFrame:
    """Cash movement by category per period and subsidiary.

    Lines whose subsidiary is unknown (the group treasury included) are left
    out here; the executive dashboard counts them.
    """
    subs = dims.subsidiary.select(F.col("subsidiary_key").alias("_sk"), "subsidiary_code")
    cash = fct_cash.join(subs, fct_cash["subsidiary_key"] == subs["_sk"], "inner")
    return cash.groupBy("fiscal_year", "fiscal_month", "subsidiary_code").agg(
        _cash_bucket("Operating").alias("operating_cf"),
        _cash_bucket("Investing").alias("investing_cf"),
        _cash_bucket("Financing").alias("financing_cf"),
        F.sum("net_cash_php").cast(MONEY).alias("net_cash_movement"),
    )


def rpt_forecast_accuracy(fct_gl: DataFrame, fct_forecast: DataFrame, dims: Dimensions) -> DataFrame:
    """Error of each forecast version against actuals, one row per cell and version.

    Rows that differ only in account or cost center look alike and are kept
    apart on purpose.  Actuals without a forecast do not appear.
    """
    fc = fct_forecast.groupBy(*CELL, "version").agg(F.sum("forecast_amount_php").cast(MONEY).alias("forecast_php"))
    act = (
        fct_gl.filter(" AND ".join(f"{c} IS NOT NULL" for c in CELL))
        .groupBy(*CELL)
        .agg(F.sum("net_amount_php").alias("_actual"))
    )
    joined = fc.join(act, list(CELL), "left")
    joined = left_lookup(
        joined, dims.subsidiary, [("subsidiary_key", "subsidiary_key")], ["subsidiary_code", "subsidiary_name"], "_s_"
    )
    actual = F.coalesce(F.col("_actual"), F.lit(0)).cast(MONEY)
    err = (actual - F.col("forecast_php")).cast(MONEY)
    return joined.select(
        "fiscal_year",
        "fiscal_month",
        F.col("version").alias("forecast_version"),
        "subsidiary_code",
        "subsidiary_name",
        actual.alias("actual_php"),
        "forecast_php",
        err.alias("forecast_error_php"),
        pct(F.abs(err), F.abs(F.col("forecast_php"))).alias("abs_pct_error"),
    )


def forecast_accuracy_from_staging(
    stg_gl: DataFrame,
    stg_forecast: DataFrame,
    dims: Dimensions,
    fx: DataFrame,
    settings: Settings = DEFAULT,
    lines: DataFrame | None = None,
) -> DataFrame:
    """The forecast accuracy report straight from the staged ledger and forecast.

    Ledger and forecast lines are unioned and looked up once, then one
    aggregation per cell sums the actuals and each reforecast version side by
    side (staging keeps only the configured versions); cells with a NULL part
    stay apart per source, so they never meet the other side.  Each version
    present in a cell becomes one output row.  ``lines`` are stored ``report_lines``
    with these feeds, which then aren't read again.
    """
    if lines is None:
        plans = [_plan_lines(stg_forecast, "forecast", "forecast_amount_php")]
        shaped = staged_cell_lines(stg_gl, plans, dims, fx, settings, SUB_ATTRS)
    else:
        shaped = lines.where("_source <> 'budget'")
    is_actual = F.col("_source") == "actual"
    versions = list(settings.forecast_versions)
    per_version = []
    for i, v in enumerate(versions):
        is_v = (F.col("_source") == "forecast") & (F.col("version") == v)
        per_version += [F.sum(F.when(is_v, F.col("_amt"))).alias(f"_fc{i}"), F.count_if(is_v).alias(f"_n{i}")]
    cells = shaped.groupBy(*CELL, *SUB_ATTRS, "_unmatched_source").agg(
        F.coalesce(F.sum(F.when(is_actual, F.col("_amt"))), F.lit(0)).cast(MONEY).alias("actual_php"), *per_version
    )
    entries = F.array(
        *[
            F.when(
                F.col(f"_n{i}") > 0,
                F.struct(F.lit(v).alias("forecast_version"), F.col(f"_fc{i}").cast(MONEY).alias("forecast_php")),
            )
            for i, v in enumerate(versions)
        ]
    )
    exploded = cells.select("*", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("_v"))
    err = (F.col("actual_php") - F.col("_v.forecast_php")).cast(MONEY)
    return exploded.select(
        "fiscal_year",
        "fiscal_month",
        "_v.forecast_version",
        "subsidiary_code",
        "subsidiary_name",
        "actual_php",
        "_v.forecast_php",
        err.alias("forecast_error_php"),
        pct(F.abs(err), F.abs(F.col("_v.forecast_php"))).alias("abs_pct_error"),
    )


def rpt_subsidiary_consolidation(pnl: DataFrame, fct_ic: DataFrame) -> DataFrame:
    """Group revenue and net income per period after intercompany eliminations.

    Every intercompany charge, loans included, is eliminated from revenue;
    net income is reported unchanged.
    """
    standalone = pnl.groupBy("fiscal_year", "fiscal_month").agg(
        F.sum("revenue").cast(MONEY).alias("standalone_revenue"),
        F.sum("net_income").cast(MONEY).alias("standalone_net_income"),
    )
    ic = (
        fct_ic.filter(F.col("fiscal_year").isNotNull() & F.col("fiscal_month").isNotNull())
        .groupBy("fiscal_year", "fiscal_month")
        .agg(F.sum("amount_php").alias("_elim"))
    )
    joined = standalone.join(ic, ["fiscal_year", "fiscal_month"], "left")
    elim = F.coalesce(F.col("_elim"), F.lit(0)).cast(MONEY)
    return joined.select(
        "fiscal_year",
        "fiscal_month",
        "standalone_revenue",
        "standalone_net_income",
        elim.alias("intercompany_eliminations_php"),
        (F.col("standalone_revenue") - elim).cast(MONEY).alias("consolidated_revenue"),
        F.col("standalone_net_income").alias("consolidated_net_income"),
    )


# P&L lines that the dashboard deducts from revenue to reach EBITDA.
EBITDA_DEDUCTIONS = ("COGS", "Personnel Costs", "Occupancy", "Marketing", "D&A", "Admin & General")


def _in_period(df: DataFrame, period: tuple[int, int] | DataFrame) -> DataFrame:
    if isinstance(period, DataFrame):
        chosen = F.broadcast(period.select(F.col("fiscal_year").alias("_py"), F.col("fiscal_month").alias("_pm")))
        cond = (df["fiscal_year"] == chosen["_py"]) & (df["fiscal_month"] == chosen["_pm"])
        return df.join(chosen, cond, "left_semi")
    year, month = period
    return df.filter((F.col("fiscal_year") == year) & (F.col("fiscal_month") == month))


def rpt_executive_dashboard(
    variance: DataFrame,
    cash: DataFrame,
    period: tuple[int, int] | DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Group KPIs, margins, cash and status flags for one period.

    ``period`` is a (year, month) pair or a one-row table of them (the latest
    closed period).  Callers that know the pair should filter the facts
    before the variance report so the filter reaches the scans.  No variance
    rows give no dashboard row.  Buckets go by P&L line here (unlike the P&L
    summary, which goes by account type).
    """
    v = _in_period(variance, period)
    pnl = v.groupBy("fiscal_year", "fiscal_month").agg(
        _bucket("pnl_line", "Net Revenue").alias("total_revenue"),
        _bucket("pnl_line", "COGS").alias("total_cogs"),
        _bucket("pnl_line", "Personnel Costs").alias("personnel_costs"),
        _bucket("pnl_line", "Finance Costs").alias("finance_costs"),
        _bucket("pnl_line", "Tax").alias("_tax"),
        F.sum(
            F.when(F.col("pnl_line").isin(*EBITDA_DEDUCTIONS), F.col("actual_php")).otherwise(F.lit(0))
        ).alias("_ebitda_costs"),
        F.sum("budget_php").cast(MONEY).alias("total_budget"),
        F.sum("forecast_php").cast(MONEY).alias("total_forecast"),
        F.sum("variance_vs_budget_php").cast(MONEY).alias("total_variance_vs_budget"),
    )
    c = _in_period(cash, period)
    cash = c.groupBy(F.col("fiscal_year").alias("_cy"), F.col("fiscal_month").alias("_cm")).agg(
        _bucket("cf_category", "Operating", "net_cash_php").alias("operating_cf"),
        _bucket("cf_category", "Investing", "net_cash_php").alias("investing_cf"),
        _bucket("cf_category", "Financing", "net_cash_php").alias("financing_cf"),
        F.sum("net_cash_php").cast(MONEY).alias("net_cash_movement"),
    )
    joined = pnl.join(
        cash, (pnl["fiscal_year"] == cash["_cy"]) & (pnl["fiscal_month"] == cash["_cm"]), "left"
    )
    rev = F.col("total_revenue")
    gp = (rev - F.col("total_cogs")).cast(MONEY)
    ebitda = (rev - F.col("_ebitda_costs")).cast(MONEY)
    net = (ebitda - F.col("finance_costs") - F.col("_tax")).cast(MONEY)
    variance, budget = F.col("total_variance_vs_budget"), F.col("total_budget")
    within = (budget != 0) & (variance >= F.lit(settings.budget_tolerance) * F.abs(budget))
    out = joined.select(
        "fiscal_year",
        "fiscal_month",
        "total_revenue",
        "total_cogs",
        gp.alias("gross_profit"),
        pct(gp, rev).alias("gross_margin_pct"),
        ebitda.alias("ebitda"),
        pct(ebitda, rev).alias("ebitda_margin_pct"),
        "personnel_costs",
        "finance_costs",
        net.alias("net_income"),
        pct(net, rev).alias("net_margin_pct"),
        "total_budget",
        "total_forecast",
        "total_variance_vs_budget",
        pct(variance, F.abs(budget)).alias("variance_pct_vs_budget"),
        "operating_cf",
        "investing_cf",
        "financing_cf",
        "net_cash_movement",
    )
    net_c = F.col("net_income")
    return out.select(
        "*",
        F.when(net_c > 0, "PROFITABLE").when(net_c == 0, "BREAK-EVEN").otherwise("LOSS").alias(
            "profitability_status"
        ),
        F.when(F.col("operating_cf") > 0, "POSITIVE").otherwise("NEGATIVE").alias("operating_cf_status"),
        F.when(variance >= 0, "ON-BUDGET").when(within, "WITHIN-5%").otherwise("OVER-BUDGET").alias("budget_status"),
    )


def month_bounds(period: tuple[int, int]) -> tuple[date, date]:
    """First and last day of a fiscal period (fiscal months are calendar months)."""
    year, month = period
    first = date(year, month, 1)
    nxt = date(year + (month == 12), month % 12 + 1, 1)
    return first, date.fromordinal(nxt.toordinal() - 1)
