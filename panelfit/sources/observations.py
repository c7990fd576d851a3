"""Typing of loaded observation lines.

A ticker-month file can be loaded many times (month-to-date runs, reruns,
late backfills); each load is a complete version of the file. Only the
latest load of each file is current.

Scale notes. The latest load per file is found with a partially aggregated
``max`` (one row per file leaves each map task). Lines are shuffled once, by
ticker, and each task keeps the current ones with a hash join against the latest
loads of its own tickers, one row per ticker. Removing copies, resolving cells and all that groups by
ticker then works within these partitions, however many files there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.functions.parsing import (
    day_of_key,
    month_of_path,
    parse_number,
    ticker_of_path,
)
from panelfit.session import task_count


def current_lines(observations: DataFrame, copies_once: bool = True, fields: DataFrame | None = None) -> DataFrame:
    """Lines of each file's latest load.

    Lines equal in (source_file, loaded_at, line_no) are exact copies. With
    ``copies_once`` a whole-row distinct keeps one of them; consumers that resolve
    cells with a ``max_by`` aggregate, which folds identical copies anyway, pass
    ``False``. ``fields`` (column ``field``), a fixed dictionary, leaves out
    lines of all other fields before anything is shuffled. The lines have their
    ``ticker`` and are hash-partitioned on it.
    """
    def by_ticker(df: DataFrame) -> DataFrame:
        return df.withColumn("ticker", ticker_of_path("source_file")).repartition(task_count(df.sparkSession), "ticker")

    files = observations.where(F.col("source_file").isNotNull()).groupBy("source_file").agg(F.max("loaded_at").alias("latest"))
    latest = by_ticker(files).groupBy("ticker").agg(
        F.map_from_entries(F.collect_list(F.struct("source_file", "latest"))).alias("latest_loads"))
    if fields is not None:
        observations = observations.join(F.broadcast(fields), F.col("alert_filter_name") == F.col("field"), "left_semi")
    lines, latest = by_ticker(observations).alias("lines"), latest.alias("latest").hint("shuffle_hash")
    # The only equal key is the one that both sides are partitioned on, so neither is shuffled again.
    is_current = F.col("loaded_at") == F.try_element_at("latest_loads", F.col("source_file"))
    current = lines.join(latest, (F.col("lines.ticker") == F.col("latest.ticker")) & is_current, "left_semi")
    return current.distinct() if copies_once else current


def type_lines(lines: DataFrame) -> DataFrame:
    """Split keys and parse values of raw observation lines (no row is dropped)."""
    # A ticker column that the lines have keeps their partitioning.
    ticker = F.col("ticker") if "ticker" in lines.columns else ticker_of_path("source_file")
    return lines.select(
        "source_file",
        F.col("line_no").alias("row_seq"),
        "loaded_at",
        ticker.alias("ticker"),
        month_of_path("source_file").alias("month"),
        day_of_key("ticker_date").alias("date"),
        F.col("alert_filter_name").alias("field"),
        parse_number("alert_value").alias("alert_value"),
        parse_number("filter_value1").alias("min_value"),
        parse_number("filter_value2").alias("max_value"),
    )


def normalize_observations(observations: DataFrame, copies_once: bool = True, fields: DataFrame | None = None) -> DataFrame:
    """Typed current observation lines (of all fields, or only of ``fields``).

    One row per line of each file's latest load. ``ticker`` and ``month``
    come from the file path, ``date`` from the last 8 characters of the key
    (null unless a real day), and the three values are parsed leniently:
    anything that is not a decimal number is null.
    """
    return type_lines(current_lines(observations, copies_once, fields))


def select_month(typed: DataFrame, month: str | None) -> DataFrame:
    """Rows of the chosen month, as the preparation step reads them.

    ``month`` longer than 5 characters selects files of exactly that month;
    shorter text (for example ``'all'``) or ``None`` selects every month
    starting with ``202``. Rows without a valid date are left out.
    """
    if month is not None and len(month) > 5:
        # The suffix test on the raw path is implied by the month test and can
        # be pushed into the Parquet scan.
        selected = typed.where(F.col("source_file").endswith(f"{month}.csv") & (F.col("month") == F.lit(month)))
    else:
        selected = typed.where(F.col("month").startswith("202"))
    return selected.where(F.col("date").isNotNull())


def scan_observation_month(observations: DataFrame, month: str | None = "202406") -> DataFrame:
    """Typed rows of one month (or of every month), repeated cells kept."""
    return select_month(normalize_observations(observations), month).select(
        "source_file", "row_seq", "ticker", "month", "date", "field",
        "alert_value", "min_value", "max_value")


# Reference SQL (DuckDB) for the typed current lines, used to test this module.
NUMBER_SQL = ("CASE WHEN regexp_matches(replace(trim({c}), ',', ''), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
              "THEN TRY_CAST(replace(trim({c}), ',', '') AS DOUBLE) END")

TYPED_OBSERVATIONS_CTE = f"""
latest_load AS (SELECT source_file, max(loaded_at) AS loaded_at FROM observations GROUP BY source_file),
current_line AS (
  SELECT DISTINCT o.* FROM observations o JOIN latest_load l USING (source_file, loaded_at)),
typed AS (
  SELECT source_file, line_no AS row_seq, loaded_at,
         split_part(source_file, '/', 1) AS ticker,
         CASE WHEN source_file LIKE '%.csv' AND regexp_matches(right(source_file, 10)[1:6], '^[0-9]{{6}}$')
              THEN right(source_file, 10)[1:6] END AS month,
         CASE WHEN regexp_matches(right(ticker_date, 8), '^[0-9]{{8}}$')
              THEN CAST(try_strptime(right(ticker_date, 8), '%Y%m%d') AS DATE) END AS date,
         alert_filter_name AS field,
         {NUMBER_SQL.format(c='alert_value')} AS alert_value,
         {NUMBER_SQL.format(c='filter_value1')} AS min_value,
         {NUMBER_SQL.format(c='filter_value2')} AS max_value
  FROM current_line)"""

NORMALIZE_OBSERVATIONS_SQL = f"""WITH {TYPED_OBSERVATIONS_CTE}
SELECT source_file, row_seq, loaded_at, ticker, month, date, field, alert_value, min_value, max_value FROM typed"""

SCAN_OBSERVATION_MONTH_SQL = f"""WITH {TYPED_OBSERVATIONS_CTE}
SELECT source_file, row_seq, ticker, month, date, field, alert_value, min_value, max_value
FROM typed WHERE month = '202406' AND date IS NOT NULL"""
