"""Data-quality and bookkeeping reports over observations and dictionaries.

All reports aggregate the large observation table down to one row per
field, ticker, day or line before joining the small dictionaries, so the
joins see aggregated rows and the dictionaries are broadcast.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfit.functions.parsing import day_of_key, is_unparsable, ticker_of_key, ticker_of_path
from panelfit.sources.observations import TYPED_OBSERVATIONS_CTE

EDGE_SPACE = "^[\\s\u00a0]|[\\s\u00a0]$"


def field_catalog(typed: DataFrame, whitelist: DataFrame, field_roles: DataFrame,
                  dictionary: DataFrame, model_table: DataFrame) -> DataFrame:
    """One row per observed field text with volume, reach, dates, row kinds and dictionary standing."""
    stats = (typed.groupBy("field")
             .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("ticker").alias("tickers"),
                  F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                  F.count("alert_value").alias("alert_rows"),
                  F.count_if(F.col("min_value").isNotNull() | F.col("max_value").isNotNull())
                  .alias("filter_rows")))
    wl = whitelist.select("field", F.lit(True).alias("whitelisted"))
    roles = (field_roles.where(F.col("role").isNotNull())
             .groupBy(F.col("field_name").alias("field"))
             .agg(F.array_sort(F.collect_set("role")).alias("roles")))
    uses = (dictionary.select("model", F.col("feature").alias("field"))
            .unionByName(model_table.select("model", F.col("target_field").alias("field")))
            .groupBy("field").agg(F.countDistinct("model").cast("int").alias("models")))
    return (stats.join(F.broadcast(wl), "field", "left")
            .join(F.broadcast(roles), "field", "left")
            .join(F.broadcast(uses), "field", "left")
            .select("field", "rows", "tickers", "first_date", "last_date", "alert_rows", "filter_rows",
                    F.coalesce("whitelisted", F.lit(False)).alias("whitelisted"),
                    F.coalesce("roles", F.array().cast("array<string>")).alias("roles"),
                    F.coalesce("models", F.lit(0)).cast("int").alias("models")))


def duplicate_cell_report(typed: DataFrame) -> DataFrame:
    """Cells (ticker, date, field) observed more than once, and whether the copies disagree.

    Exact copies of a line, which ``typed`` may hold, count once. One sort serves
    all of it: a cell's lines are ordered by value, so that equal versions and
    copies of a line follow each other. The hash only makes the sort's comparisons short.
    """
    cell, values, line = ["hash", "ticker", "date", "field"], ["alert_value", "min_value", "max_value"], ["row_seq", "source_file"]
    in_order = Window.partitionBy(*cell).orderBy(*values, *line)

    def repeated(columns: list[str]) -> F.Column:
        return reduce(and_, (F.lag(c).over(in_order).eqNullSafe(F.col(c)) for c in columns))

    # Every line has a file, so only a cell's first line has none before it.
    is_first = F.lag("source_file").over(in_order).isNull()
    return (typed.where(F.col("date").isNotNull()).withColumn("hash", F.xxhash64(*cell[1:]))
            .select(*cell, *values, *line, (is_first | ~repeated(values)).alias("new_version"),
                    (is_first | ~repeated(values + line)).alias("new_line"))
            .groupBy(*cell)
            .agg(F.count_if("new_line").alias("n_rows"), F.count_if("new_version").alias("n_versions"),
                 F.min("row_seq").cast("int").alias("first_seq"), F.max("row_seq").cast("int").alias("last_seq"),
                 F.min_by("alert_value", F.struct(*line)).alias("first_alert"),
                 F.max_by("alert_value", F.struct(*line)).alias("last_alert"))
            .where(F.col("n_rows") > 1).drop("hash"))


VALUE_TEXTS = ("alert_value", "filter_value1", "filter_value2")


def quarantine(current: DataFrame) -> DataFrame:
    """Current lines that cannot be trusted, each with the first reason that applies."""
    first_bad = F.coalesce(*[F.when(is_unparsable(c), F.col(c)) for c in VALUE_TEXTS])
    reason = (F.when(day_of_key("ticker_date").isNull(), "bad_date")
              .when(ticker_of_key("ticker_date") != ticker_of_path("source_file"), "ticker_mismatch")
              .when(F.col("alert_filter_name") == "", "empty_field")
              .when(first_bad.isNotNull(), "bad_number"))
    return (current.select("source_file", "line_no", "ticker_date",
                           F.col("alert_filter_name").alias("field"), reason.alias("reason"),
                           F.when(reason == "bad_number", first_bad).alias("raw_value"))
            .where(F.col("reason").isNotNull()))


def trusted_lines(current: DataFrame) -> DataFrame:
    """Current lines that no quarantine reason applies to; they flow on to typing and preparation."""
    return current.join(quarantine(current).select("source_file", "line_no"), ["source_file", "line_no"],
                        "left_anti")


def dictionary_validation(model_fields: DataFrame, dictionary: DataFrame, model_table: DataFrame,
                          whitelist: DataFrame, typed: DataFrame) -> DataFrame:
    """Dictionary lines with issues: repeats, edge spaces, unknown or unobserved names, shared targets."""
    observed = (typed.groupBy("field")
                .agg(F.max(F.col("min_value").isNotNull()).alias("has_min")))
    lines = model_fields.select("line_no", F.col("targets").alias("model"), F.col("inputs").alias("feature"))
    first = dictionary.select("model", "feature", F.col("line_no").alias("first_line_of_pair"))
    wl = whitelist.select(F.col("field").alias("feature"), F.lit(True).alias("listed"))
    obs_f = observed.select(F.col("field").alias("feature"), F.lit(True).alias("seen"), "has_min")
    j = (lines.join(F.broadcast(first), ["model", "feature"], "left")
         .join(F.broadcast(wl), "feature", "left")
         .join(obs_f, "feature", "left"))
    line_issues = F.array_compact(F.array(
        F.when(F.col("line_no") > F.col("first_line_of_pair"), F.lit("repeated_pair")),
        F.when(F.col("feature").rlike(EDGE_SPACE), F.lit("edge_space")),
        F.when(F.col("listed").isNull(), F.lit("not_whitelisted")),
        F.when(F.col("seen").isNull(), F.lit("never_observed")),
        F.when(F.coalesce(F.col("has_min"), F.lit(False)), F.lit("input_is_filter"))))
    per_line = j.select("line_no", F.explode(line_issues).alias("issue"), "model", "feature")
    targets = model_table.select("model", "target_field", F.col("first_line").alias("line_no"))
    seen_t = observed.select(F.col("field").alias("target_field"), F.lit(True).alias("seen"))
    sharing = model_table.groupBy("target_field").agg(F.count(F.lit(1)).alias("n_models"))
    t = (targets.join(seen_t, "target_field", "left").join(F.broadcast(sharing), "target_field"))
    model_issues = F.array_compact(F.array(
        F.when(F.col("seen").isNull(), F.lit("target_never_observed")),
        F.when(F.col("n_models") > 1, F.lit("shared_target_field"))))
    per_model = t.select("line_no", F.explode(model_issues).alias("issue"), "model",
                         F.lit(None).cast("string").alias("feature"))
    return per_line.unionByName(per_model).select(
        F.col("line_no").cast("int").alias("line_no"), "issue", "model", "feature")


def tickers_without_data(universe: DataFrame, typed: DataFrame) -> DataFrame:
    """Listed tickers with no observations, and observed tickers on no list."""
    data = typed.select("ticker").distinct().withColumn("has_data", F.lit(True))
    listed = universe.select("ticker", "lists", F.lit(True).alias("listed"))
    j = listed.join(data, "ticker", "full_outer")
    issue = (F.when(F.col("listed") & F.col("has_data").isNull(), "listed_no_data")
             .when(F.col("listed").isNull() & F.col("has_data"), "data_not_listed"))
    return (j.select("ticker", issue.alias("issue"),
                     F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))
            .where(F.col("issue").isNotNull()))


def restrict_universe(typed: DataFrame, universe: DataFrame) -> DataFrame:
    """Observations of universe tickers only (exact, case-sensitive match)."""
    return typed.join(universe.select("ticker"), "ticker", "left_semi")


def daily_alert_activity(typed: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Per day and whitelisted alert: tickers it fired for, total count and the top ticker."""
    cells = (typed.where(F.col("date").isNotNull())
             .join(F.broadcast(whitelist), "field", "left_semi")
             .groupBy("ticker", "date", "field")
             .agg(F.max_by("alert_value", F.struct("row_seq", "source_file")).alias("alert_value"))
             .where(F.col("alert_value").isNotNull()))
    top = F.min_by("ticker", F.struct((-F.col("alert_value")).alias("v"), F.col("ticker").alias("t")))
    return (cells.groupBy("date", "field")
            .agg(F.count(F.lit(1)).alias("tickers"), F.sum("alert_value").alias("total"),
                 top.alias("top_ticker")))


def approx_distinct_fields_per_ticker(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog estimate of distinct fields per ticker."""
    rows = typed.where(F.col("date").isNotNull()
                       & (F.col("alert_value").isNotNull() | F.col("min_value").isNotNull()
                          | F.col("max_value").isNotNull()))
    return (rows.groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("field", rsd).cast("double").alias("fields_est")))


def approx_filter_quantiles(typed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each filter's first and second values."""
    rows = typed.where(F.col("date").isNotNull() & F.col("min_value").isNotNull())
    long = rows.select("field", F.explode(F.array(
        F.struct(F.lit("min_value").alias("column"), F.col("min_value").alias("v")),
        F.struct(F.lit("max_value").alias("column"), F.col("max_value").alias("v")))).alias("s")) \
        .select("field", "s.column", "s.v")
    q = F.percentile_approx("v", [0.05, 0.5, 0.95], accuracy)
    return (long.groupBy("field", "column")
            .agg(F.count("v").alias("n"), q.alias("q"))
            .select("field", "column", "n", F.get("q", 0).alias("p05"), F.get("q", 1).alias("p50"),
                    F.get("q", 2).alias("p95")))


def approx_active_tickers_per_alert(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month and alert: exact rows and an estimate of distinct tickers it fired for."""
    rows = typed.where(F.col("date").isNotNull() & (F.col("alert_value") > 0))
    return (rows.groupBy("month", "field")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("ticker", rsd).cast("double").alias("tickers_est")))


# Reference SQL (DuckDB) for some reports, used to test this module. They build
# on the typed-observation CTE of the sources.
def _typed_cte() -> str:
    return TYPED_OBSERVATIONS_CTE


DUPLICATE_CELL_REPORT_SQL = f"""WITH {_typed_cte()},
r AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date, field ORDER BY row_seq, source_file) AS a,
            row_number() OVER (PARTITION BY ticker, date, field ORDER BY row_seq DESC, source_file DESC) AS b
  FROM typed WHERE date IS NOT NULL)
SELECT ticker, date, field, count(*) AS n_rows,
       count(DISTINCT (coalesce(CAST(alert_value AS VARCHAR), '~'), coalesce(CAST(min_value AS VARCHAR), '~'),
                       coalesce(CAST(max_value AS VARCHAR), '~'))) AS n_versions,
       CAST(min(row_seq) AS INTEGER) AS first_seq, CAST(max(row_seq) AS INTEGER) AS last_seq,
       max(CASE WHEN a = 1 THEN alert_value END) AS first_alert,
       max(CASE WHEN b = 1 THEN alert_value END) AS last_alert
FROM r GROUP BY ticker, date, field HAVING count(*) > 1"""

DAILY_ALERT_ACTIVITY_SQL = f"""WITH {_typed_cte()},
wl AS (SELECT DISTINCT alert AS field FROM alert_names),
c AS (
  SELECT ticker, date, field, alert_value,
         row_number() OVER (PARTITION BY ticker, date, field ORDER BY row_seq DESC, source_file DESC) AS rk
  FROM typed WHERE date IS NOT NULL AND field IN (SELECT field FROM wl)),
w AS (SELECT * FROM c WHERE rk = 1 AND alert_value IS NOT NULL),
t AS (SELECT *, row_number() OVER (PARTITION BY date, field ORDER BY alert_value DESC, ticker) AS top FROM w)
SELECT date, field, count(*) AS tickers, sum(alert_value) AS total, max(CASE WHEN top = 1 THEN ticker END) AS top_ticker
FROM t GROUP BY date, field"""

TICKERS_WITHOUT_DATA_SQL = f"""WITH {_typed_cte()},
lines AS (
  SELECT list_file, regexp_replace(regexp_replace(ticker, '^[ \\t\\r]+', ''), '[ \\t\\r]+$', '') AS ticker
  FROM watchlists),
u AS (SELECT ticker, list_sort(list_distinct(list(list_file))) AS lists FROM lines
      WHERE ticker IS NOT NULL AND ticker <> '' AND ticker <> 'Ticker' GROUP BY ticker),
d AS (SELECT DISTINCT ticker FROM typed)
SELECT u.ticker, 'listed_no_data' AS issue, u.lists FROM u WHERE u.ticker NOT IN (SELECT ticker FROM d)
UNION ALL
SELECT d.ticker, 'data_not_listed', CAST([] AS VARCHAR[]) FROM d WHERE d.ticker NOT IN (SELECT ticker FROM u)"""

QUARANTINE_BAD_OBSERVATIONS_SQL = f"""WITH {_typed_cte()},
checked AS (
  SELECT c.source_file, c.line_no, c.ticker_date, c.alert_filter_name AS field, t.date,
         regexp_extract(c.ticker_date, '^(.*)_[^_]*$', 1) AS key_ticker, t.ticker,
         coalesce(
           CASE WHEN trim(c.alert_value) <> '' AND lower(trim(c.alert_value)) <> 'nan' AND t.alert_value IS NULL
                THEN c.alert_value END,
           CASE WHEN trim(c.filter_value1) <> '' AND lower(trim(c.filter_value1)) <> 'nan' AND t.min_value IS NULL
                THEN c.filter_value1 END,
           CASE WHEN trim(c.filter_value2) <> '' AND lower(trim(c.filter_value2)) <> 'nan' AND t.max_value IS NULL
                THEN c.filter_value2 END) AS bad
  FROM current_line c JOIN typed t ON t.source_file = c.source_file AND t.row_seq = c.line_no),
reasoned AS (
  SELECT *, CASE WHEN date IS NULL THEN 'bad_date'
                 WHEN key_ticker <> ticker THEN 'ticker_mismatch'
                 WHEN field = '' THEN 'empty_field'
                 WHEN bad IS NOT NULL THEN 'bad_number' END AS reason
  FROM checked)
SELECT source_file, line_no, ticker_date, field, reason,
       CASE WHEN reason = 'bad_number' THEN bad END AS raw_value
FROM reasoned WHERE reason IS NOT NULL"""

FIELD_CATALOG_SQL = f"""WITH {_typed_cte()},
wl AS (SELECT DISTINCT alert AS field FROM alert_names),
roles AS (SELECT field_name AS field, list_sort(list_distinct(list(role))) AS roles FROM field_roles
          WHERE role IS NOT NULL GROUP BY field_name),
uses AS (SELECT field, CAST(count(DISTINCT model) AS INTEGER) AS models FROM (
           SELECT targets AS model, inputs AS field FROM model_fields
           UNION ALL
           SELECT targets, CASE WHEN suffix(targets, '_Max') THEN targets[1:length(targets) - 4] ELSE targets END
           FROM model_fields) GROUP BY field),
stats AS (SELECT field, count(*) AS rows, count(DISTINCT ticker) AS tickers, min(date) AS first_date,
                 max(date) AS last_date, count(alert_value) AS alert_rows,
                 count_if(min_value IS NOT NULL OR max_value IS NOT NULL) AS filter_rows
          FROM typed GROUP BY field)
SELECT s.field, s.rows, s.tickers, s.first_date, s.last_date, s.alert_rows, s.filter_rows,
       wl.field IS NOT NULL AS whitelisted, coalesce(r.roles, CAST([] AS VARCHAR[])) AS roles,
       coalesce(u.models, 0) AS models
FROM stats s LEFT JOIN wl USING (field) LEFT JOIN roles r USING (field) LEFT JOIN uses u USING (field)"""

RESTRICT_UNIVERSE_SQL = f"""WITH {_typed_cte()},
lines AS (
  SELECT regexp_replace(regexp_replace(ticker, '^[ \\t\\r]+', ''), '[ \\t\\r]+$', '') AS ticker
  FROM watchlists WHERE suffix(list_file, 'watch_core.csv')),
u AS (SELECT DISTINCT ticker FROM lines WHERE ticker IS NOT NULL AND ticker <> '' AND ticker <> 'Ticker')
SELECT source_file, row_seq, ticker, date, field, alert_value, min_value, max_value
FROM typed WHERE ticker IN (SELECT ticker FROM u)"""

DICTIONARY_VALIDATION_SQL = f"""WITH {_typed_cte()},
observed AS (SELECT field, bool_or(min_value IS NOT NULL) AS has_min FROM typed GROUP BY field),
firsts AS (SELECT targets, inputs, min(line_no) AS first_line FROM model_fields GROUP BY ALL),
models AS (SELECT targets AS model, min(line_no) AS line_no,
                  CASE WHEN suffix(targets, '_Max') THEN targets[1:length(targets) - 4] ELSE targets END AS tf
           FROM model_fields GROUP BY targets),
lines AS (SELECT l.line_no, l.targets AS model, l.inputs AS feature, f.first_line,
                 l.inputs IN (SELECT alert FROM alert_names) AS listed, o.field IS NOT NULL AS seen, o.has_min
          FROM model_fields l JOIN firsts f USING (targets, inputs) LEFT JOIN observed o ON o.field = l.inputs)
SELECT line_no, 'repeated_pair' AS issue, model, feature FROM lines WHERE line_no > first_line
UNION ALL SELECT line_no, 'edge_space', model, feature FROM lines
  WHERE regexp_matches(feature, '^[\\s\xa0]|[\\s\xa0]$')
UNION ALL SELECT line_no, 'not_whitelisted', model, feature FROM lines WHERE NOT listed
UNION ALL SELECT line_no, 'never_observed', model, feature FROM lines WHERE NOT seen
UNION ALL SELECT line_no, 'input_is_filter', model, feature FROM lines WHERE coalesce(has_min, false)
UNION ALL SELECT line_no, 'target_never_observed', model, NULL FROM models WHERE tf NOT IN (SELECT field FROM observed)
UNION ALL SELECT m.line_no, 'shared_target_field', m.model, NULL FROM models m
  WHERE (SELECT count(*) FROM models x WHERE x.tf = m.tf) > 1"""
