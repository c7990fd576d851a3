"""Dictionaries and the ticker universe.

The model dictionary, the role dictionary and the alert whitelist are fixed
configuration tables: they hold tens to hundreds of rows and do not grow with
the data, so joins against them broadcast them explicitly. Watch lists grow
with the number of tickers; joins against the universe are left to the
planner's size-checked broadcast (and AQE), with a sort-merge join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfit.functions.parsing import bound_of, target_field_of

LIST_HEADER = "Ticker"


def clean_ticker(text) -> F.Column:
    """Ticker text trimmed of spaces, tabs and carriage returns (case kept)."""
    return F.regexp_replace(F.regexp_replace(text, r"^[ \t\r]+", ""), r"[ \t\r]+$", "")


def universe_lines(watchlists: DataFrame) -> DataFrame:
    """Watch-list lines that name a ticker: trimmed, without blanks or the header text."""
    t = clean_ticker(F.col("ticker"))
    return (watchlists.select("list_file", "line_no", t.alias("ticker"))
            .where(F.col("ticker").isNotNull() & (F.col("ticker") != "") & (F.col("ticker") != LIST_HEADER)))


def scan_universe(watchlists: DataFrame) -> DataFrame:
    """Distinct tickers of the watch lists, with the sorted lists naming each one."""
    return (universe_lines(watchlists)
            .groupBy("ticker")
            .agg(F.array_sort(F.collect_set("list_file")).alias("lists"),
                 F.count(F.lit(1)).alias("entries")))


def scan_model_dictionary(model_fields: DataFrame) -> DataFrame:
    """One row per distinct (model, feature) pair with target field, bound and position.

    A repeated pair counts once at its first line; ``feature_pos`` numbers a
    model's distinct features 1, 2, ... by first line. Names are kept exactly.
    """
    pairs = (model_fields.groupBy(F.col("targets").alias("model"), F.col("inputs").alias("feature"))
             .agg(F.min("line_no").alias("line_no")))
    pos = Window.partitionBy("model").orderBy("line_no", "feature")
    return pairs.select(
        "model",
        target_field_of("model").alias("target_field"),
        bound_of("model").alias("bound"),
        "feature",
        F.row_number().over(pos).cast("int").alias("feature_pos"),
        "line_no",
    )


def model_input_lists(model_fields: DataFrame) -> DataFrame:
    """One row per model: its distinct features in first-seen order."""
    d = scan_model_dictionary(model_fields)
    return (d.groupBy("model", "target_field", "bound")
            .agg(F.array_sort(F.collect_list(F.struct("feature_pos", "feature"))).alias("s"),
                 F.min("line_no").alias("first_line"))
            .select("model", "target_field", "bound",
                    F.col("s.feature").alias("features"),
                    F.size("s").cast("int").alias("n_features"),
                    F.col("first_line").cast("int").alias("first_line")))


def models(model_fields: DataFrame) -> DataFrame:
    """One row per model with target field, bound and dictionary order (``first_line``)."""
    return (model_fields.groupBy(F.col("targets").alias("model"))
            .agg(F.min("line_no").alias("first_line"))
            .select("model", target_field_of("model").alias("target_field"),
                    bound_of("model").alias("bound"), "first_line"))


def model_routes(model_fields: DataFrame) -> DataFrame:
    """Which field feeds which model, and in what role.

    One row per (model, field): role ``input`` for each feature (with its
    position), and role ``target`` for the model's target field unless that
    field is also one of the model's features, in which case input wins.
    """
    d = scan_model_dictionary(model_fields)
    inputs = d.select("model", F.col("feature").alias("field"), F.lit("input").alias("role"),
                      "bound", "target_field", "feature_pos")
    targets = (models(model_fields)
               .select("model", F.col("target_field").alias("field"), F.lit("target").alias("role"),
                       "bound", "target_field", F.lit(None).cast("int").alias("feature_pos"))
               .join(inputs.select("model", "field"), ["model", "field"], "left_anti"))
    return inputs.unionByName(targets)


def alert_whitelist(alert_names: DataFrame) -> DataFrame:
    """Distinct whitelisted alert names, matched exactly."""
    return alert_names.select(F.col("alert").alias("field")).where(F.col("field").isNotNull()).distinct()


def exact_roles(field_roles: DataFrame) -> DataFrame:
    """Distinct (field, role) pairs whose role is exactly ``Input`` or ``Target``."""
    return (field_roles.where(F.col("role").isin("Input", "Target"))
            .select(F.col("field_name").alias("field"), "role").distinct())


# Reference SQL (DuckDB) for the universe and the model dictionary, used to test this module.
SCAN_UNIVERSE_SQL = r"""
WITH lines AS (
  SELECT list_file, regexp_replace(regexp_replace(ticker, '^[ \t\r]+', ''), '[ \t\r]+$', '') AS ticker
  FROM watchlists)
SELECT ticker, list_sort(list_distinct(list(list_file))) AS lists, count(*) AS entries
FROM lines WHERE ticker IS NOT NULL AND ticker <> '' AND ticker <> 'Ticker' GROUP BY ticker"""

MODEL_DICTIONARY_CTE = """
pairs AS (SELECT targets AS model, inputs AS feature, min(line_no) AS line_no FROM model_fields GROUP BY 1, 2),
dictionary AS (
  SELECT model,
         CASE WHEN suffix(model, '_Max') THEN model[1:length(model) - 4] ELSE model END AS target_field,
         CASE WHEN suffix(model, '_Max') THEN 'max' ELSE 'min' END AS bound,
         feature,
         CAST(row_number() OVER (PARTITION BY model ORDER BY line_no, feature) AS INTEGER) AS feature_pos,
         line_no
  FROM pairs)"""

SCAN_MODEL_DICTIONARY_SQL = f"WITH {MODEL_DICTIONARY_CTE} SELECT * FROM dictionary"

MODEL_INPUT_LISTS_SQL = f"""WITH {MODEL_DICTIONARY_CTE}
SELECT model, target_field, bound, list(feature ORDER BY feature_pos) AS features,
       CAST(count(*) AS INTEGER) AS n_features, CAST(min(line_no) AS INTEGER) AS first_line
FROM dictionary GROUP BY model, target_field, bound"""

ARTIFACT_NAME_SQL = r"""
WITH lines AS (
  SELECT regexp_replace(regexp_replace(ticker, '^[ \t\r]+', ''), '[ \t\r]+$', '') AS ticker FROM watchlists),
u AS (SELECT DISTINCT ticker FROM lines WHERE ticker IS NOT NULL AND ticker <> '' AND ticker <> 'Ticker'),
m AS (SELECT DISTINCT targets AS model,
             CASE WHEN suffix(targets, '_Max') THEN targets[1:length(targets) - 4] ELSE targets END AS tf
      FROM model_fields)
SELECT u.ticker, m.model,
  regexp_replace(u.ticker || m.model || '_Input_Var', '[!"#$%&''()*+,\-./:;<=>?@\[\]^_`{|}~]', '', 'g') || '.csv'
    AS input_file,
  regexp_replace(u.ticker || m.model || '_Output_Var', '[!"#$%&''()*+,\-./:;<=>?@\[\]^_`{|}~]', '', 'g') || '.csv'
    AS output_file,
  regexp_replace(u.ticker || m.tf || 'PREDICTIONS', '[!"#$%&''()*+,\-./:;<=>?@\[\]^_`{|}~]', '', 'g') || '.csv'
    AS predictions_file
FROM u CROSS JOIN m"""
