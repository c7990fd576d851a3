"""From typed observations to one dense row per (ticker, model, date).

Steps, in the order that gives the documented results:

1. Route every observation to each model that uses its field, as an input
   (alert count) or as the target (first or second filter value by bound).
2. Resolve repeated cells: the last input row wins, even if null, and the
   first target row wins.
3. Count each field's non-null values against ``n_in``, the number of dates
   with any input row, and keep fields with at least
   ``max(1, floor(t * n_in))`` values.
4. Keep dates that have both an input row (kept or pruned) and a target row.
5. Fill the remaining nulls with zero.

Plan shape. Routing is a broadcast join against the fixed-size dictionary.
Resolution is a hash aggregation on ``(ticker, model, date, field)`` with a
map-side partial aggregate, so repeated observations of a hot ticker collapse
before the shuffle; stored lines come partitioned by ticker and need none. The
resolved cells are then hash-partitioned once on ``(ticker, model)`` into a fixed
number of partitions and cached; every later
aggregate, window and join in this module groups by that key or a superset of
it and reuses the partitioning, and so does the grouped fit downstream. Joins
build their hash tables from the side with one row per group, so the wide rows
of days are never sorted for them. A group holds at most one row per day and
field, so no single task ever sees more than one group's history.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfit.session import task_count
from panelfit.sources.dictionaries import MODEL_DICTIONARY_CTE
from panelfit.sources.observations import TYPED_OBSERVATIONS_CTE

GROUP = ["ticker", "model"]
DEFAULT_THRESHOLD = 0.5


def route_observations(typed: DataFrame, routes: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Send each dated observation to every model that uses its field.

    ``routes`` is :func:`panelfit.sources.dictionaries.model_routes`; it is a
    fixed-size dictionary and is broadcast. Fields used by no model drop out.
    ``extra_keys`` are further columns to carry along.
    """
    obs = typed.where(F.col("date").isNotNull())
    joined = obs.join(F.broadcast(routes), "field")
    value = (F.when(F.col("role") == "input", F.col("alert_value"))
             .when(F.col("bound") == "max", F.col("max_value"))
             .otherwise(F.col("min_value")))
    return joined.select("ticker", "model", *extra_keys, "date", "field", "role", value.alias("value"),
                         "source_file", "row_seq", "feature_pos")


def resolve_duplicates(routed: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One value per (ticker, model, date, field): last input row, first target row.

    Rows are ordered by ``row_seq`` (then file name, for a total order). The
    winning row's value is taken even when it is null.
    """
    order = F.struct("row_seq", "source_file")
    value = (F.when(F.col("role") == "input", F.max_by("value", order))
             .otherwise(F.min_by("value", order)))
    return (routed.groupBy("ticker", "model", *extra_keys, "date", "field", "role", "feature_pos")
            .agg(value.alias("value"), F.count(F.lit(1)).alias("n_rows")))


def threshold_of(t: float, n_in: F.Column) -> F.Column:
    """``max(1, floor(t * n_in))`` in double arithmetic, as a bigint."""
    return F.greatest(F.lit(1).cast("bigint"), F.floor(F.lit(float(t)) * n_in.cast("double")).cast("bigint"))


@dataclass
class Preparation:
    """Lazy intermediate tables of one preparation run.

    ``cells`` are resolved cells (output of :func:`resolve_duplicates`) of the
    rows chosen for the run; ``threshold`` is the pruning fraction ``t``.
    """

    resolved: DataFrame
    threshold: float = DEFAULT_THRESHOLD
    keys: tuple[str, ...] = ("ticker", "model")

    @cached_property
    def cells(self) -> DataFrame:
        """Resolved cells, hash-partitioned on the group key and cached once.

        Every later table reads these cells several times (days, coverage,
        counts, alignment, packing for the fit). Caching computes them once
        and, unlike a checkpointed copy, keeps their hash partitioning, so no
        later aggregate, window or join on the group key shuffles again. A
        lost executor's cached blocks are recomputed from the lineage; call
        :meth:`release` when the run is done.

        The partition count is fixed, at least ``spark.sql.shuffle.partitions``
        and the cluster's default parallelism, rather than left to AQE: cells
        are few bytes per group but the fit downstream costs CPU per group,
        and byte-based coalescing would put thousands of groups' fits into
        one task.
        """
        n = task_count(self.resolved.sparkSession)
        return self.resolved.repartition(n, *self.keys).persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        """Drop the cached cells."""
        if "cells" in self.__dict__:
            self.__dict__.pop("cells").unpersist()

    @cached_property
    def days(self) -> DataFrame:
        """One row per (ticker, model, date) with any cell: sides present, input map, target value."""
        is_input = F.col("role") == "input"
        is_target = F.col("role") == "target"
        return (self.cells.groupBy(*self.keys, "date")
                .agg(F.max(is_input).alias("has_input"),
                     F.max(is_target).alias("has_target"),
                     F.map_from_entries(F.collect_list(F.when(is_input, F.struct("field", "value"))))
                     .alias("values"),
                     F.max(F.when(is_target, F.col("value"))).alias("y")))

    @cached_property
    def group_counts(self) -> DataFrame:
        """Per group: input dates, target dates and aligned dates."""
        return (self.days.groupBy(*self.keys)
                .agg(F.count_if("has_input").alias("n_in"),
                     F.count_if("has_target").alias("n_target"),
                     F.count_if(F.col("has_input") & F.col("has_target")).alias("n")))

    @cached_property
    def coverage(self) -> DataFrame:
        """Per (ticker, model, field): cells, non-null values, threshold and kept flag."""
        per_field = (self.cells.groupBy(*self.keys, "field", "role", "feature_pos")
                     .agg(F.count(F.lit(1)).alias("cells"), F.count("value").alias("non_null")))
        th = threshold_of(self.threshold, F.col("n_in"))
        return (per_field.join(self.group_counts.select(*self.keys, "n_in").hint("shuffle_hash"), list(self.keys))
                .withColumn("threshold", th)
                .withColumn("kept", F.col("non_null") >= F.col("threshold")))

    @cached_property
    def kept_features(self) -> DataFrame:
        """Per group with a kept input: kept input names in dictionary order."""
        kept = self.coverage.where((F.col("role") == "input") & F.col("kept"))
        return (kept.groupBy(*self.keys)
                .agg(F.array_sort(F.collect_list(F.struct("feature_pos", "field"))).alias("s"))
                .select(*self.keys, F.col("s.field").alias("feature_names")))

    @cached_property
    def target_kept(self) -> DataFrame:
        """Groups whose target field is kept."""
        return (self.coverage.where((F.col("role") == "target") & F.col("kept"))
                .select(*self.keys).distinct())

    @cached_property
    def fittable_groups(self) -> DataFrame:
        """Groups with a kept target and at least one kept input."""
        return self.kept_features.join(self.target_kept.hint("shuffle_hash"), list(self.keys), "left_semi")

    @cached_property
    def aligned_days(self) -> DataFrame:
        """Dates with both an input row and a target row, for fittable groups."""
        return (self.days.where(F.col("has_input") & F.col("has_target"))
                .join(self.fittable_groups.hint("shuffle_hash"), list(self.keys)))

    @cached_property
    def matrices(self) -> DataFrame:
        """Dense rows: kept input values (0 when null or absent) and the target (0 when null)."""
        features = F.transform("feature_names",
                               lambda name: F.coalesce(F.try_element_at("values", name), F.lit(0.0)))
        return self.aligned_days.select(
            *self.keys, "date", "feature_names", features.alias("features"),
            F.coalesce(F.col("y"), F.lit(0.0)).alias("y"))


def prepare(routed: DataFrame, threshold: float = DEFAULT_THRESHOLD,
            extra_keys: tuple[str, ...] = ()) -> Preparation:
    """Resolve routed rows and return the lazy preparation tables.

    ``extra_keys`` (for example ``("month",)``) split each (ticker, model)
    group further, so one pass prepares many independent panels.
    """
    if not 0.0 < threshold < 1.0:
        raise ValueError("threshold must lie strictly between 0 and 1")
    keys = tuple(GROUP) + tuple(extra_keys)
    return Preparation(resolve_duplicates(routed, extra_keys), threshold, keys)


def pivot_inputs(resolved: DataFrame) -> DataFrame:
    """One row per (ticker, model, date) with input cells: a field-to-value map (nulls kept)."""
    inputs = resolved.where(F.col("role") == "input")
    return (inputs.groupBy(*GROUP, "date")
            .agg(F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("values"))
            .withColumn("n_fields", F.size("values").cast("int")))


def prune_sparse_features(prep: Preparation, input_lists: DataFrame) -> DataFrame:
    """Per group with any routed cell: kept and dropped inputs, and whether the target is kept.

    ``dropped`` lists every other dictionary feature of the model in order,
    including all-null and never-observed ones.
    """
    cov = prep.coverage
    kept_inputs = (cov.where((F.col("role") == "input") & F.col("kept"))
                   .groupBy(*GROUP)
                   .agg(F.array_sort(F.collect_list(F.struct("feature_pos", "field"))).alias("s")))
    target = (cov.where(F.col("role") == "target")
              .groupBy(*GROUP).agg(F.max("kept").alias("target_kept")))
    groups = prep.group_counts.select(*GROUP, "n_in")
    lists = F.broadcast(input_lists.select("model", "features"))
    kept = F.coalesce(F.col("s.field"), F.array().cast("array<string>"))
    return (groups.join(kept_inputs, GROUP, "left").join(target, GROUP, "left").join(lists, "model")
            .select(*GROUP, "n_in", kept.alias("kept"),
                    F.filter("features", lambda f: ~F.array_contains(kept, f)).alias("dropped"),
                    F.coalesce(F.col("target_kept"), F.lit(False)).alias("target_kept")))


def unmatched_dates(prep: Preparation) -> DataFrame:
    """Dates of fittable groups present on only one side, inputs or target."""
    one_sided = prep.days.where(F.col("has_input") != F.col("has_target"))
    side = F.when(F.col("has_input"), F.lit("input_only")).otherwise(F.lit("target_only"))
    return (one_sided.join(prep.fittable_groups.select(*GROUP), GROUP, "left_semi")
            .select(*GROUP, "date", side.alias("side")))


def group_status(prep: Preparation, tickers: DataFrame, model_table: DataFrame,
                 min_rows: int = 7) -> DataFrame:
    """One status per (ticker, model), the first that applies.

    ``no_inputs``, ``no_target`` (no target dates, or target pruned),
    ``no_features`` (no input kept), ``too_few_rows`` (fewer than
    ``min_rows`` aligned dates) or ``ok``. The model table is the fixed-size
    dictionary, so pairing it with every ticker is a broadcast, linear in tickers.
    """
    pairs = tickers.select("ticker").distinct().crossJoin(F.broadcast(model_table.select("model")))
    kept = prep.kept_features.select(*GROUP, F.lit(True).alias("has_kept_input"))
    tk = prep.target_kept.select(*GROUP, F.lit(True).alias("is_target_kept"))
    counts = prep.group_counts
    j = (pairs.join(counts, GROUP, "left").join(kept, GROUP, "left").join(tk, GROUP, "left")
         .select(*GROUP,
                 F.coalesce("n_in", F.lit(0)).cast("bigint").alias("n_in"),
                 F.coalesce("n_target", F.lit(0)).cast("bigint").alias("n_target"),
                 F.coalesce("n", F.lit(0)).cast("bigint").alias("n_all"),
                 F.coalesce("has_kept_input", F.lit(False)).alias("has_kept_input"),
                 F.coalesce("is_target_kept", F.lit(False)).alias("is_target_kept")))
    fittable = F.col("has_kept_input") & F.col("is_target_kept")
    n = F.when(fittable, F.col("n_all")).otherwise(F.lit(0)).cast("bigint")
    status = (F.when(F.col("n_in") == 0, "no_inputs")
              .when((F.col("n_target") == 0) | ~F.col("is_target_kept"), "no_target")
              .when(~F.col("has_kept_input"), "no_features")
              .when(n < min_rows, "too_few_rows")
              .otherwise("ok"))
    return (j.withColumn("n", n).withColumn("status", status)
            .withColumn("n_test", F.when(F.col("status") == "ok", F.floor(F.col("n") * 3 / 10)).cast("bigint"))
            .select(*GROUP, "n_in", "n_target", "n", "n_test", "status"))


THRESHOLD_GRID = [i / 10 for i in range(1, 10)]


def threshold_sweep(prep: Preparation, thresholds: list[float] = THRESHOLD_GRID) -> DataFrame:
    """Kept input count and target flag per group at each pruning threshold.

    Each coverage row is paired with the fixed, short list of thresholds.
    """
    ts = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("t")
    per_field = (prep.cells.groupBy(*GROUP, "field", "role")
                 .agg(F.count("value").alias("non_null"))
                 .join(prep.group_counts.select(*GROUP, "n_in"), GROUP))
    swept = per_field.select("*", ts)
    th = F.greatest(F.lit(1).cast("bigint"), F.floor(F.col("t") * F.col("n_in").cast("double")).cast("bigint"))
    kept = F.col("non_null") >= th
    return (swept.groupBy(*GROUP, "t")
            .agg(F.count_if((F.col("role") == "input") & kept).cast("int").alias("kept"),
                 F.coalesce(F.max(F.when(F.col("role") == "target", kept)), F.lit(False)).alias("target_kept")))


def chronological_split(matrices: DataFrame, holdout: float = 0.3) -> DataFrame:
    """Mark rows train or test; the latest ``floor(holdout * n)`` dates of a group are test."""
    w_order = Window.partitionBy(*GROUP).orderBy("date")
    w_all = Window.partitionBy(*GROUP)  # same key as the preparation's partitioning: no shuffle
    pos = F.row_number().over(w_order)
    n = F.count(F.lit(1)).over(w_all)
    n_test = F.floor(F.col("n") * F.lit(float(holdout)))
    return (matrices.select(*GROUP, "date", pos.cast("int").alias("pos"), n.cast("int").alias("n"))
            .withColumn("split", F.when(F.col("pos") > F.col("n") - n_test, "test").otherwise("train")))


def standardize(matrices: DataFrame) -> DataFrame:
    """Z-scores of every feature and the target over all of a group's rows.

    Population deviation; a zero deviation is replaced by 1. The long form is
    windowed on ``(ticker, model, i)``, which the ``(ticker, model)`` hash
    partitioning already satisfies.
    """
    long = matrices.select(*GROUP, "date", F.posexplode("features").alias("i", "x"))
    w = Window.partitionBy(*GROUP, "i")
    sd = F.stddev_pop("x").over(w)
    z = (F.col("x") - F.avg("x").over(w)) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)
    zf = (long.select(*GROUP, "date", "i", z.alias("z"))
          .groupBy(*GROUP, "date")
          .agg(F.array_sort(F.collect_list(F.struct("i", "z"))).alias("s"))
          .select(*GROUP, "date", F.col("s.z").alias("z_features")))
    wy = Window.partitionBy(*GROUP)
    sdy = F.stddev_pop("y").over(wy)
    zy = matrices.select(*GROUP, "date", ((F.col("y") - F.avg("y").over(wy))
                                         / F.when(sdy == 0, F.lit(1.0)).otherwise(sdy)).alias("z_y"))
    return zy.join(zf, [*GROUP, "date"], "left").select(
        *GROUP, "date", F.coalesce("z_features", F.array().cast("array<double>")).alias("z_features"), "z_y")


# Reference SQL (DuckDB) for routing, resolution, coverage and alignment of
# month 202406 at threshold 0.5, used to test this module. It builds on the
# typed-observation and dictionary CTEs of the sources.
def _month_cells_cte(month: str = "202406") -> str:
    """Routing, resolution, coverage and alignment CTEs; ``month`` 'all' pools every 202x month."""
    return f"""{TYPED_OBSERVATIONS_CTE}, {MODEL_DICTIONARY_CTE},
models AS (SELECT DISTINCT model, target_field, bound FROM dictionary),
routes AS (
  SELECT model, feature AS field, 'input' AS role, bound, feature_pos FROM dictionary
  UNION ALL
  SELECT m.model, m.target_field, 'target', m.bound, NULL FROM models m
  WHERE NOT EXISTS (SELECT 1 FROM dictionary d WHERE d.model = m.model AND d.feature = m.target_field)),
routed AS (
  SELECT t.ticker, r.model, t.date, t.field, r.role, r.feature_pos, t.row_seq, t.source_file,
         CASE WHEN r.role = 'input' THEN t.alert_value WHEN r.bound = 'max' THEN t.max_value ELSE t.min_value END AS value
  FROM typed t JOIN routes r ON t.field = r.field
  WHERE t.date IS NOT NULL AND {"t.month LIKE '202%'" if month == "all" else f"t.month = '{month}'"}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, model, date, field
             ORDER BY CASE WHEN role = 'input' THEN -row_seq ELSE row_seq END) AS rk,
         count(*) OVER (PARTITION BY ticker, model, date, field) AS n_rows
  FROM routed),
cells AS (SELECT ticker, model, date, field, role, feature_pos, value, n_rows FROM ranked WHERE rk = 1),
n_in AS (SELECT ticker, model, count(DISTINCT CASE WHEN role = 'input' THEN date END) AS n_in
         FROM cells GROUP BY 1, 2),
coverage AS (
  SELECT c.ticker, c.model, c.field, c.role, c.feature_pos, count(*) AS cells, count(c.value) AS non_null, n.n_in,
         CAST(greatest(1, floor(0.5 * n.n_in)) AS BIGINT) AS threshold
  FROM cells c JOIN n_in n USING (ticker, model) GROUP BY ALL),
kept_groups AS (
  SELECT ticker, model FROM coverage WHERE role = 'input' AND non_null >= threshold
  INTERSECT
  SELECT ticker, model FROM coverage WHERE role = 'target' AND non_null >= threshold),
sides AS (
  SELECT ticker, model, date, bool_or(role = 'input') AS has_input, bool_or(role = 'target') AS has_target
  FROM cells GROUP BY ALL)"""


FEATURE_COVERAGE_SQL = f"""WITH {_month_cells_cte()}
SELECT ticker, model, field, role, cells, non_null, n_in, threshold, non_null >= threshold AS kept FROM coverage"""

ALIGN_DATES_SQL = f"""WITH {_month_cells_cte()}
SELECT s.ticker, s.model, s.date FROM sides s JOIN kept_groups k USING (ticker, model)
WHERE s.has_input AND s.has_target"""

GROUP_STATUS_SQL = f"""WITH {_month_cells_cte()},
tickers AS (SELECT DISTINCT ticker FROM typed WHERE month = '202406' AND date IS NOT NULL),
counts AS (SELECT ticker, model, count_if(has_input) AS n_in, count_if(has_target) AS n_target,
                  count_if(has_input AND has_target) AS n_all FROM sides GROUP BY ALL),
flags AS (SELECT ticker, model,
                 bool_or(role = 'input' AND non_null >= threshold) AS has_kept_input,
                 bool_or(role = 'target' AND non_null >= threshold) AS target_kept
          FROM coverage GROUP BY ALL),
g AS (
  SELECT t.ticker, m.model, coalesce(c.n_in, 0) AS n_in, coalesce(c.n_target, 0) AS n_target,
         CASE WHEN coalesce(f.has_kept_input, false) AND coalesce(f.target_kept, false)
              THEN coalesce(c.n_all, 0) ELSE 0 END AS n,
         coalesce(f.has_kept_input, false) AS has_kept_input, coalesce(f.target_kept, false) AS target_kept
  FROM tickers t CROSS JOIN models m
  LEFT JOIN counts c ON c.ticker = t.ticker AND c.model = m.model
  LEFT JOIN flags f ON f.ticker = t.ticker AND f.model = m.model),
s AS (
  SELECT *, CASE WHEN n_in = 0 THEN 'no_inputs'
                 WHEN n_target = 0 OR NOT target_kept THEN 'no_target'
                 WHEN NOT has_kept_input THEN 'no_features'
                 WHEN n < 7 THEN 'too_few_rows' ELSE 'ok' END AS status FROM g)
SELECT ticker, model, CAST(n_in AS BIGINT) AS n_in, CAST(n_target AS BIGINT) AS n_target, CAST(n AS BIGINT) AS n,
       CAST(CASE WHEN status = 'ok' THEN floor(n * 3 / 10) END AS BIGINT) AS n_test, status FROM s"""

PREPARE_MODEL_MATRICES_SQL = f"""WITH {_month_cells_cte()},
kept_inputs AS (SELECT ticker, model, field, feature_pos FROM coverage WHERE role = 'input' AND non_null >= threshold),
days AS (SELECT s.ticker, s.model, s.date FROM sides s JOIN kept_groups USING (ticker, model)
         WHERE s.has_input AND s.has_target),
targets AS (SELECT ticker, model, date, coalesce(value, 0.0) AS y FROM cells WHERE role = 'target')
SELECT d.ticker, d.model, d.date,
       list(k.field ORDER BY k.feature_pos) AS feature_names,
       list(coalesce(c.value, 0.0) ORDER BY k.feature_pos) AS features,
       any_value(t.y) AS y
FROM days d JOIN kept_inputs k USING (ticker, model)
LEFT JOIN cells c ON c.ticker = d.ticker AND c.model = d.model AND c.date = d.date AND c.field = k.field
                 AND c.role = 'input'
JOIN targets t ON t.ticker = d.ticker AND t.model = d.model AND t.date = d.date
GROUP BY d.ticker, d.model, d.date"""


def _all_months_routed_cte() -> str:
    """Routed rows of every dated observation (all months), for routing and resolution."""
    return f"""{TYPED_OBSERVATIONS_CTE}, {MODEL_DICTIONARY_CTE},
models AS (SELECT DISTINCT model, target_field, bound FROM dictionary),
routes AS (
  SELECT model, feature AS field, 'input' AS role, bound FROM dictionary
  UNION ALL
  SELECT m.model, m.target_field, 'target', m.bound FROM models m
  WHERE NOT EXISTS (SELECT 1 FROM dictionary d WHERE d.model = m.model AND d.feature = m.target_field)),
routed AS (
  SELECT t.ticker, r.model, t.date, t.field, r.role,
         CASE WHEN r.role = 'input' THEN t.alert_value WHEN r.bound = 'max' THEN t.max_value ELSE t.min_value END AS value,
         t.source_file, t.row_seq
  FROM typed t JOIN routes r ON t.field = r.field WHERE t.date IS NOT NULL)"""


ROUTE_OBSERVATIONS_SQL = f"WITH {_all_months_routed_cte()} SELECT * FROM routed"

RESOLVE_DUPLICATES_SQL = f"""WITH {_all_months_routed_cte()},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, model, date, field
             ORDER BY CASE WHEN role = 'input' THEN -row_seq ELSE row_seq END) AS rk,
         count(*) OVER (PARTITION BY ticker, model, date, field) AS n_rows
  FROM routed)
SELECT ticker, model, date, field, role, value, n_rows FROM ranked WHERE rk = 1"""

UNMATCHED_DATES_SQL = f"""WITH {_month_cells_cte()}
SELECT s.ticker, s.model, s.date, CASE WHEN s.has_input THEN 'input_only' ELSE 'target_only' END AS side
FROM sides s JOIN kept_groups USING (ticker, model) WHERE s.has_input <> s.has_target"""

CHRONOLOGICAL_SPLIT_SQL = f"""WITH {_month_cells_cte()},
aligned AS (SELECT s.ticker, s.model, s.date FROM sides s JOIN kept_groups USING (ticker, model)
            WHERE s.has_input AND s.has_target),
p AS (SELECT *, CAST(row_number() OVER (PARTITION BY ticker, model ORDER BY date) AS INTEGER) AS pos,
             CAST(count(*) OVER (PARTITION BY ticker, model) AS INTEGER) AS n FROM aligned)
SELECT ticker, model, date, pos, n,
       CASE WHEN pos > n - floor(0.3 * n) THEN 'test' ELSE 'train' END AS split FROM p"""

THRESHOLD_SWEEP_SQL = f"""WITH {_month_cells_cte()},
ts AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS t),
per_field AS (SELECT ticker, model, field, role, count(value) AS non_null FROM cells GROUP BY ALL),
j AS (SELECT p.*, n.n_in, ts.t, p.non_null >= greatest(1, floor(ts.t * n.n_in)) AS ok
      FROM per_field p JOIN n_in n USING (ticker, model) CROSS JOIN ts)
SELECT ticker, model, t, CAST(count_if(role = 'input' AND ok) AS INTEGER) AS kept,
       coalesce(bool_or(CASE WHEN role = 'target' THEN ok END), false) AS target_kept
FROM j GROUP BY ticker, model, t"""

PIVOT_INPUTS_SQL = f"""WITH {_all_months_routed_cte()},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, model, date, field ORDER BY row_seq DESC) AS rk
  FROM routed WHERE role = 'input')
SELECT ticker, model, date, map_from_entries(list((field, value))) AS "values",
       CAST(count(*) AS INTEGER) AS n_fields
FROM ranked WHERE rk = 1 GROUP BY ticker, model, date"""

PRUNE_SPARSE_FEATURES_SQL = f"""WITH {_month_cells_cte()},
lists AS (SELECT model, list(feature ORDER BY feature_pos) AS features FROM dictionary GROUP BY model),
kept AS (SELECT ticker, model, list(field ORDER BY feature_pos) AS kept FROM coverage
         WHERE role = 'input' AND non_null >= threshold GROUP BY ALL),
tk AS (SELECT ticker, model, bool_or(non_null >= threshold) AS target_kept FROM coverage
       WHERE role = 'target' GROUP BY ALL)
SELECT n.ticker, n.model, n.n_in, coalesce(k.kept, CAST([] AS VARCHAR[])) AS kept,
       list_filter(l.features, lambda f: NOT list_contains(coalesce(k.kept, CAST([] AS VARCHAR[])), f)) AS dropped,
       coalesce(tk.target_kept, false) AS target_kept
FROM n_in n JOIN lists l USING (model) LEFT JOIN kept k USING (ticker, model) LEFT JOIN tk USING (ticker, model)"""

PERIOD_LABEL_SQL = f"""WITH {_month_cells_cte("all")},
aligned AS (SELECT s.ticker, s.model, s.date FROM sides s JOIN kept_groups USING (ticker, model)
            WHERE s.has_input AND s.has_target)
SELECT ticker, model, strftime(min(date), '%Y%m') AS period, min(date) AS first_date, max(date) AS last_date,
       count(*) AS n
FROM aligned GROUP BY ticker, model"""

INPUT_TARGET_CORRELATION_SQL = f"""WITH m AS ({PREPARE_MODEL_MATRICES_SQL}),
long AS (SELECT ticker, model, y, unnest(feature_names) AS feature, unnest(features) AS x FROM m),
agg AS (SELECT ticker, model, feature, count(*) AS n, corr(x, y) AS r, min(x) AS xmin, max(x) AS xmax,
               min(y) AS ymin, max(y) AS ymax FROM long GROUP BY ALL)
SELECT ticker, model, feature, n,
       CASE WHEN n >= 2 AND xmin <> xmax AND ymin <> ymax THEN r END AS r FROM agg"""

STANDARDIZE_SQL = f"""WITH m AS ({PREPARE_MODEL_MATRICES_SQL}),
long AS (SELECT ticker, model, date, unnest(features) AS x, unnest(generate_series(1, len(features))) AS i FROM m),
zx AS (SELECT ticker, model, date, i,
              (x - avg(x) OVER g) / CASE WHEN stddev_pop(x) OVER g = 0 THEN 1 ELSE stddev_pop(x) OVER g END AS z
       FROM long WINDOW g AS (PARTITION BY ticker, model, i)),
zf AS (SELECT ticker, model, date, list(z ORDER BY i) AS z_features FROM zx GROUP BY ALL),
zy AS (SELECT ticker, model, date,
              (y - avg(y) OVER g) / CASE WHEN stddev_pop(y) OVER g = 0 THEN 1 ELSE stddev_pop(y) OVER g END AS z_y
       FROM m WINDOW g AS (PARTITION BY ticker, model))
SELECT zy.ticker, zy.model, zy.date, zf.z_features, zy.z_y FROM zy JOIN zf USING (ticker, model, date)"""
