"""Versions of the observation history: what stood when, and what a merge would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfit.session import task_count
from panelfit.sources.observations import type_lines

VALUES = ["alert_value", "min_value", "max_value"]


def value_history(observations: DataFrame) -> DataFrame:
    """Every observed value with the span of file loads in which it stood.

    Each load of a file is a full version of it. One row per unbroken run of a
    file's loads in which a (date, field) has the same values: ``valid_from`` is
    the run's first load, ``valid_to`` the next one after it (null if there is
    none). Lines are shuffled once, by file; every step works within these partitions.
    """
    n = task_count(observations.sparkSession)
    files = (observations.select("source_file", "loaded_at").distinct().repartition(n, "source_file")
             .groupBy("source_file").agg(F.array_sort(F.collect_list("loaded_at")).alias("all_loads")))
    load = F.array_position("all_loads", F.col("loaded_at"))
    # Plain values, not structs, let the aggregate work by hash instead of sorting all lines.
    cells = (type_lines(observations).where("date is not null and loaded_at is not null").repartition(n, "source_file")
             .groupBy("source_file", "loaded_at", "ticker", "date", "field")
             .agg(*(F.max_by(c, "row_seq").alias(c) for c in VALUES))
             .join(files.hint("shuffle_hash"), "source_file")
             .select("source_file", "loaded_at", "ticker", "date", "field", F.struct(*VALUES).alias("v"),
                     load.alias("load"), F.get("all_loads", load.cast("int")).alias("next_load")))
    cell = Window.partitionBy("source_file", "date", "field").orderBy("load")
    goes_on = (F.lag("load").over(cell) == F.col("load") - 1) & F.lag("v").over(cell).eqNullSafe(F.col("v"))
    runs = cells.withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn(
        "run", F.sum("begins").over(cell))
    return (runs.groupBy("source_file", "ticker", "date", "field", "run")
            .agg(F.min("loaded_at").alias("valid_from"), F.max_by("next_load", "load").alias("valid_to"),
                 F.count(F.lit(1)).alias("loads"), F.first("v").alias("v"))
            .select("source_file", "ticker", "date", "field", "valid_from", "valid_to", "loads", "v.*"))


def compare_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells on which two versions of ticker-months disagree, for the ticker-months of ``new``.

    Both have ``ticker, month, date, field``, the three values, and ``order``: a
    cell's last row counts. Null equals null, but not 0. Both sides go through
    one aggregate, so no join has to match their cells.
    """
    compared = new.select("ticker", "month").distinct()
    sides = (old.join(compared, ["ticker", "month"], "left_semi").withColumn("is_new", F.lit(False))
             .unionByName(new.withColumn("is_new", F.lit(True))))
    value = F.struct(*VALUES)
    cells = sides.where(F.col("date").isNotNull()).groupBy("ticker", "month", "date", "field").agg(
        F.max_by(value, F.when(~F.col("is_new"), F.col("order"))).alias("old"),
        F.max_by(value, F.when(F.col("is_new"), F.col("order"))).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    pairs = [F.col(f"{side}.{name}_value").alias(f"{side}_{name}") for name in ("alert", "min", "max") for side in ("old", "new")]
    return cells.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "ticker", "month", "date", "field", change.alias("change"), *pairs)
