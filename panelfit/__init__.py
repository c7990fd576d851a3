"""panelfit: many small regressions over a daily panel of stock tickers, on Spark.

The package extracts observations from stored snapshot pages and legacy CSV
loads, reshapes them into per-model feature sets driven by a dictionary table,
prunes sparse features, fits and scores one regression per ticker and model in
a single distributed job, and ranks the results across tickers. Every stage is
a ``DataFrame -> DataFrame`` function; see ``panelfit.jobs`` for the named jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
