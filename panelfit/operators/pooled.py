"""One regression per model over the rows of all tickers, and dictionaries proposed from such fits.

Rows of a model never meet in one place. Each task adds up the cross products of
the tickers it holds and gives out one row of sums for each model; solving a model
reads as many such rows as there were tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.operators import linear, moments
from panelfit.operators.fitting import GROUP, pack_groups, unpack


class Sums:
    """Count, sums, cross products and range of rows that hold features and, at last, the target."""

    def __init__(self, width: int):
        self.n, self.sums, self.products = 0, np.zeros(width), np.zeros((width, width))
        self.low, self.high = np.full(width, np.inf), np.full(width, -np.inf)

    def add(self, rows: np.ndarray) -> None:
        self.n += len(rows)
        self.sums += rows.sum(axis=0)
        self.products += rows.T @ rows
        self.low = np.minimum(self.low, rows.min(axis=0, initial=np.inf))
        self.high = np.maximum(self.high, rows.max(axis=0, initial=-np.inf))

    def row(self) -> tuple:
        return self.n, self.sums, self.products.ravel(), self.low, self.high

    @classmethod
    def of(cls, rows: list[tuple]) -> Sums:
        """The sums of several tasks, added up."""
        n, sums, products, low, high = zip(*rows)
        total = cls(len(sums[0]))
        total.n, total.sums = int(sum(n)), np.sum(sums, axis=0)
        total.products = np.sum(products, axis=0).reshape(total.products.shape)
        total.low, total.high = np.min(low, axis=0), np.max(high, axis=0)
        return total

    def centred(self) -> np.ndarray:
        return self.products - np.outer(self.sums, self.sums) / max(self.n, 1)


SUMS = ["n", "sums", "products", "low", "high"]
SUMS_SCHEMA = "{0}n long, {0}sums array<double>, {0}products array<double>, {0}low array<double>, {0}high array<double>"


def _solve_model(train: Sums, test: Sums) -> tuple[np.ndarray, float | None]:
    """Coefficients from the training sums and R2 from the test sums."""
    centred = train.centred()
    varied = train.high > train.low
    coefs, _ = moments.solve(centred[:-1, :-1], centred[:-1, -1], varied[:-1] & varied[-1])
    if not test.n:
        return coefs, None
    intercept = (train.sums[-1] - coefs @ train.sums[:-1]) / train.n
    # Errors are actual values less predictions, both weighted sums of a row's entries and 1.
    weights = np.append(-coefs, 1.0)
    error = weights @ test.products @ weights - 2 * intercept * weights @ test.sums + test.n * intercept ** 2
    if test.high[-1] == test.low[-1]:
        return coefs, 1.0 if error <= 1e-18 * test.n else 0.0
    return coefs, float(1 - error / test.centred()[-1, -1])


def cross_ticker_fits(matrices: DataFrame, input_lists: DataFrame) -> DataFrame:
    """Per model and feature: one coefficient over all tickers' standardized rows.

    ``matrices`` are prepared rows, ``input_lists`` each model's inputs in
    dictionary order. Every ticker is scaled and split into training and test rows
    by itself; a feature that it doesn't keep is 0 in its rows. ``tickers`` counts
    those that keep the feature. R2 and score are null without test rows.
    """
    packed = pack_groups(matrices, tuple(GROUP)).join(
        F.broadcast(input_lists.select("model", F.col("features").alias("inputs"))), "model")

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models: dict[str, tuple] = {}
        for batch in batches:
            for g in batch.itertuples():
                inputs = list(g.inputs)
                if g.model not in models:
                    models[g.model] = inputs, np.zeros(len(inputs), int), Sums(len(inputs) + 1), Sums(len(inputs) + 1)
                _, tickers, train, test = models[g.model]
                names, _, raw, y = unpack(g.feature_names, g.dates, g.x, g.y)
                scaled = linear.standardized(raw, y)
                at = [inputs.index(name) for name in names]
                rows = np.zeros((len(y), len(inputs) + 1))
                rows[:, at], rows[:, -1] = scaled.z, scaled.zy
                tickers[at] += 1
                n_train = linear.train_rows(len(y))
                train.add(rows[:n_train])
                test.add(rows[n_train:])
        yield pd.DataFrame([(m, i, t, *a.row(), *b.row()) for m, (i, t, a, b) in models.items()],
                           columns=["model", "inputs", "tickers", *SUMS, *(f"test_{c}" for c in SUMS)])

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        train, test = (Sums.of(list(rows[[p + c for c in SUMS]].itertuples(index=False, name=None))) for p in ("", "test_"))
        coefs, r2 = _solve_model(train, test)
        tickers = np.sum(rows["tickers"].tolist(), axis=0)
        return pd.DataFrame([(rows["model"].iloc[0], name, int(tickers[i]), train.n, test.n, coefs[i], r2, linear.signed_root(r2))
                             for i, name in enumerate(rows["inputs"].iloc[0]) if tickers[i]],
                            columns=["model", "feature", "tickers", "n_train", "n_test", "coef", "r2", "score"])

    sums = packed.mapInPandas(add_up, "model string, inputs array<string>, tickers array<long>, "
                              + SUMS_SCHEMA.format("") + ", " + SUMS_SCHEMA.format("test_"))
    return sums.groupBy("model").applyInPandas(
        solve, "model string, feature string, tickers long, n_train long, n_test long, coef double, r2 double, score double")


def propose_dictionary(typed: DataFrame, roles: DataFrame, max_inputs: int = 15) -> DataFrame:
    """For every target and bound, the inputs that together explain it best across all tickers.

    ``typed`` are normalized observations and ``roles`` distinct (field, role)
    pairs, a fixed dictionary. Each target is scaled per ticker over the days on
    which it and any input have a value. Inputs are then chosen one at a time by
    what they add to R2; ``coef`` belongs to the final choice.
    """
    fields = {"Input": [], "Target": []}
    for r in roles.collect():
        fields[r["role"]].append(r["field"])
    inputs, targets = sorted(fields["Input"]), [(f, b) for f in sorted(fields["Target"]) for b in ("min", "max")]
    schema = "target_field string, bound string, step int, feature string, r2 double, coef double"
    if not inputs or not targets:
        return typed.sparkSession.createDataFrame([], schema)

    value = F.max_by(F.struct("alert_value", "min_value", "max_value"), F.struct("row_seq", "source_file"))
    cells = (typed.where("date is not null").join(F.broadcast(roles.select("field").distinct()), "field", "left_semi")
             .groupBy("ticker", "date", "field").agg(value.alias("v")))
    days = cells.groupBy("ticker", "date").agg(F.map_from_entries(F.collect_list(F.struct("field", "v"))).alias("v"))
    x = F.transform(F.lit(inputs), lambda name: F.try_element_at("v", name)["alert_value"])
    y = F.array(*(F.try_element_at("v", F.lit(f))[f"{b}_value"] for f, b in targets))
    packed = days.groupBy("ticker").agg(F.array_sort(F.collect_list(F.struct("date", x.alias("x"), y.alias("y")))).alias("d"))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products = np.zeros((len(targets), len(inputs) + 1, len(inputs) + 1))
        for batch in batches:
            for xs, ys in zip(batch["x"], batch["y"]):
                alerts, values = (np.asarray(v, dtype=float).reshape(-1, n) for v, n in ((xs, len(inputs)), (ys, len(targets))))
                for t in range(len(targets)):
                    on = ~np.isnan(values[:, t]) & ~np.isnan(alerts).all(axis=1)
                    if on.any():
                        scaled = linear.standardized(np.nan_to_num(alerts[on]), values[on, t])
                        rows = np.column_stack([scaled.z, scaled.zy])
                        products[t] += rows.T @ rows
        yield pd.DataFrame({"target": range(len(targets)), "products": [p.ravel() for p in products]})

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        field, bound = targets[rows["target"].iloc[0]]
        total = np.sum(rows["products"].tolist(), axis=0).reshape(len(inputs) + 1, -1)
        free = [i for i, name in enumerate(inputs) if name != field]
        within, with_y = total[np.ix_(free, free)], total[free, -1]
        chosen, r2 = moments.select_forward(within, with_y, total[-1, -1], [inputs[i] for i in free], max_inputs)
        coefs, _ = moments.solve(within[np.ix_(chosen, chosen)], with_y[chosen], np.ones(len(chosen), bool)) if chosen else ([], 1)
        return pd.DataFrame([(field, bound, step + 1, inputs[free[i]], r2[step], coefs[step]) for step, i in enumerate(chosen)],
                            columns=["target_field", "bound", "step", "feature", "r2", "coef"])

    return (packed.select(F.flatten("d.x").alias("x"), F.flatten("d.y").alias("y"))
            .mapInPandas(add_up, "target int, products array<double>").groupBy("target").applyInPandas(choose, schema))
