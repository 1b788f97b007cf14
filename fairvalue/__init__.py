"""fairvalue: company valuation from financial statements, as Spark DataFrame jobs.

The package turns raw market-data tables (screener pages, ticker lists,
statement line items, weekly bars, quotes, profiles) into a company-by-report
panel, prepares it for regression, fits price models, backtests long/short
strategies on the gap between modelled and market price, and serves the
screening queries of a dashboard.

Layout:

* ``sources``   - typed scans of the raw tables and the file formats the
  workload reads and writes (ticker lists, predictions, ledgers).
* ``functions`` - small Column-level helpers (rounding, text cleanup,
  lenient number parsing).
* ``operators`` - DataFrame -> DataFrame operators, one module per stage.
* ``ml``        - distributed regressors fitted per universe.
* ``plans``     - whole jobs composed from the operators (panel build,
  preparation, fitting, backtests, tuning), with their writers.
* ``streaming`` - Structured Streaming upkeep of keyed tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
