"""Conformed dimensions of the star schema.

Dimensions keep no history: each is rebuilt whole from its sources.  Keys are
MD5 surrogate keys of the natural key, so facts can compute them without a
join where the natural key is at hand.
"""

from __future__ import annotations

from functools import cached_property
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finplan.config import DEFAULT, Settings
from finplan.functions.keys import md5_key, surrogate_key
from finplan.operators.lookups import bounded


def fiscal_period(d: Column, start: date, days: int) -> tuple[Column, Column]:
    """Fiscal year and month of a date inside the spine (NULL outside it).

    The fiscal year is the calendar year; this is the one definition the date
    dimension and the fused report plans share.
    """
    end = start + timedelta(days=days - 1)
    inside = d.between(F.lit(start), F.lit(end))
    return F.when(inside, F.year(d)), F.when(inside, F.month(d))


def dim_date(spark: SparkSession, locks: DataFrame, start: date, days: int) -> DataFrame:
    """Daily spine of ``days`` days from ``start`` with calendar, fiscal and lock fields.

    The fiscal year is the calendar year.  A period with no lock row is OPEN and
    unlocked.  Week numbers are ISO weeks; day_of_week runs Sunday 0 to Saturday 6.
    """
    d = F.col("date_key")
    spine = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_key"))
    spine = spine.select(
        "date_key",
        F.year(d).alias("calendar_year"),
        F.month(d).alias("calendar_month"),
        F.dayofmonth(d).alias("day_of_month"),
        F.monthname(d).alias("month_name"),
        F.dayname(d).alias("day_name"),
        F.quarter(d).alias("calendar_quarter"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        fiscal_period(d, start, days)[0].alias("fiscal_year"),
        fiscal_period(d, start, days)[1].alias("fiscal_month"),
        F.quarter(d).alias("fiscal_quarter"),
        F.date_format(d, "yyyy-MM").alias("period_name"),
    )
    lock = locks.select(
        F.col("fiscal_year").alias("_ly"),
        F.col("fiscal_month").alias("_lm"),
        "period_status",
        "closed_date",
        "closed_by",
    )
    joined = spine.join(
        bounded(lock),
        (spine["fiscal_year"] == lock["_ly"]) & (spine["fiscal_month"] == lock["_lm"]),
        "left",
    )
    status = F.coalesce(F.col("period_status"), F.lit("OPEN"))
    return joined.select(
        *spine.columns,
        status.alias("period_status"),
        (status == "CLOSED").alias("is_period_locked"),
        "closed_date",
        "closed_by",
    )


def dim_account(chart: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Active accounts with a surrogate key and the revenue sign flip.

    ``sign_convention`` is -1 for revenue accounts so that credits (negative
    nets) turn into positive revenue; every other account keeps its sign.
    """
    return chart.filter(F.col("is_active")).select(
        surrogate_key("gl_account_code").alias("account_key"),
        "gl_account_code",
        "account_name",
        "account_type",
        "pnl_line",
        "financial_statement",
        "normal_balance",
        "sort_order",
        "is_active",
        F.when(F.col("account_type") == settings.revenue_account_type, F.lit(-1))
        .otherwise(F.lit(1))
        .alias("sign_convention"),
    )


def dim_cost_center(hierarchy: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every cost center, inactive ones kept, flagging the shared-service center."""
    return hierarchy.select(
        surrogate_key("cost_center_code").alias("cost_center_key"),
        "cost_center_code",
        "cost_center_name",
        "department",
        "division",
        "subsidiary_code",
        F.col("cost_center_code").eqNullSafe(settings.shared_service_cost_center).alias("is_shared_service"),
        "is_active",
    )


def dim_subsidiary(hierarchy: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per subsidiary code of the cost-center hierarchy.

    The hierarchy repeats a subsidiary's attributes on each of its cost
    centers, sometimes spelled differently; the row of the smallest cost
    center code wins, so every run resolves them the same way.  This is an
    aggregate (min of a struct led by the code), which combines map-side.
    """
    pick = F.min(
        F.struct("cost_center_code", "subsidiary_name", "industry", "reporting_currency", "is_active")
    ).alias("_first")
    rows = hierarchy.groupBy("subsidiary_code").agg(pick)
    return rows.select(
        md5_key("subsidiary_code").alias("subsidiary_key"),
        "subsidiary_code",
        F.col("_first.subsidiary_name").alias("subsidiary_name"),
        F.col("_first.industry").alias("industry"),
        F.col("_first.reporting_currency").alias("reporting_currency"),
        F.col("subsidiary_code").eqNullSafe(settings.group_subsidiary).alias("is_group_entity"),
        F.col("_first.is_active").alias("is_active"),
    )


SCENARIO_ACTUAL = ("Actual", "ACTUAL")
SCENARIO_BUDGET = "Budget"
SCENARIO_FORECAST = "Revised Forecast"


def scenario_key(scenario_type: str, version) -> "F.Column":
    """Key of a scenario; ``version`` is a Column or a literal string."""
    v = version if not isinstance(version, str) else F.lit(version)
    return surrogate_key(F.lit(scenario_type), v)


def dim_scenario(stg_gl: DataFrame, stg_budget: DataFrame, stg_forecast: DataFrame) -> DataFrame:
    """Scenarios present in the data, with the date they were first loaded.

    Grouping by the constant labels (not a global aggregate) means an empty
    source contributes no row.  Order 3 is reserved for a plain forecast,
    which no feed delivers.
    """
    first = F.to_date(F.min("_loaded_at")).alias("created_date")
    actual = stg_gl.groupBy(
        F.lit(SCENARIO_ACTUAL[0]).alias("scenario_type"), F.lit(SCENARIO_ACTUAL[1]).alias("version")
    ).agg(first, F.lit(1).alias("scenario_order"))
    budget = stg_budget.groupBy(F.lit(SCENARIO_BUDGET).alias("scenario_type"), "version").agg(
        first, F.lit(2).alias("scenario_order")
    )
    forecast = stg_forecast.groupBy(F.lit(SCENARIO_FORECAST).alias("scenario_type"), "version").agg(
        first, F.lit(4).alias("scenario_order")
    )
    rows = actual.unionByName(budget).unionByName(forecast)
    return rows.select(
        surrogate_key("scenario_type", "version").alias("scenario_key"),
        "scenario_type",
        "version",
        "scenario_order",
        "created_date",
    )


def dim_employee(stg_roster: DataFrame, cost_centers: DataFrame, subsidiaries: DataFrame) -> DataFrame:
    """Employees with cost-center and subsidiary keys and annual base pay."""
    cc = cost_centers.select(F.col("cost_center_code").alias("_cc"), "cost_center_key")
    sub = subsidiaries.select(F.col("subsidiary_code").alias("_sub"), "subsidiary_key")
    joined = stg_roster.join(cc, stg_roster["cost_center"] == cc["_cc"], "left").join(
        sub, stg_roster["subsidiary"] == sub["_sub"], "left"
    )
    return joined.select(
        md5_key("employee_id").alias("employee_key"),
        "employee_id",
        "full_name",
        "cost_center_key",
        "subsidiary_key",
        "job_level",
        "monthly_base_php",
        (F.col("monthly_base_php") * 12).cast("decimal(18,2)").alias("annualized_base_php"),
        "hire_date",
        "termination_date",
        "employment_status",
        F.coalesce(F.col("employment_status") == "ACTIVE", F.lit(False)).alias("is_active"),
    )


class Dimensions:
    """The dimensions facts look up, built on first use.

    The date spine is bounded by its parameters and always broadcast; the
    account, cost-center and subsidiary dimensions are left to Spark's
    size-checked broadcast decision (see ``finplan.operators.lookups``).
    """

    def __init__(
        self,
        spark: SparkSession,
        accounts: DataFrame,
        cost_centers: DataFrame,
        locks: DataFrame,
        settings: Settings = DEFAULT,
    ):
        self.spark = spark
        self.settings = settings
        self._accounts = accounts
        self._cost_centers = cost_centers
        self._locks = locks

    @cached_property
    def date(self) -> DataFrame:
        s = self.settings
        return bounded(dim_date(self.spark, self._locks, s.calendar_start, s.calendar_days))

    @cached_property
    def account(self) -> DataFrame:
        return dim_account(self._accounts, self.settings)

    @cached_property
    def cost_center(self) -> DataFrame:
        return dim_cost_center(self._cost_centers, self.settings)

    @cached_property
    def subsidiary(self) -> DataFrame:
        return dim_subsidiary(self._cost_centers, self.settings)

    @property
    def calendar_end(self) -> date:
        return self.settings.calendar_start + timedelta(days=self.settings.calendar_days - 1)


def build_dimensions(
    spark: SparkSession,
    accounts: DataFrame,
    cost_centers: DataFrame,
    locks: DataFrame,
    settings: Settings = DEFAULT,
) -> Dimensions:
    """Date, account, cost-center and subsidiary dimensions for fact lookups."""
    return Dimensions(spark, accounts, cost_centers, locks, settings)
