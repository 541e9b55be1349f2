"""Financial planning and analysis on Spark.

Raw finance feeds (ledger, manual adjustments, budget, forecast, bank, invoices,
intercompany charges, HR roster) are cleaned into staging DataFrames, shaped
into a star schema with exact decimal money and currency conversion, and
reported on: budget variance, profit and loss, cash flow, forecast accuracy,
group consolidation and executive KPIs.  Loads, incremental merges, period
close controls and data-quality checks are DataFrame jobs as well.

Every transform is a pure ``DataFrame -> DataFrame`` function; I/O lives in
``finplan.sources`` and ``finplan.plans``.
"""

from finplan.config import Settings

__all__ = ["Settings"]
