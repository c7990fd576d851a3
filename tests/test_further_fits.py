"""Products, trees, pooled, walk-forward and whole-history fits against direct NumPy computations."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelfit import jobs
from panelfit.operators import linear, moments, quadratic, trees
from panelfit.operators.registry import score_rows
from panelfit.sources import dictionaries
from panelfit.sources.tables import Tables


def r2_of(actual, predicted):
    if actual.max() == actual.min():
        return float(np.all(predicted == actual))
    return 1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


def scaled(a):
    sd = a.std(axis=0)
    return (a - a.mean(axis=0)) / np.where(a.max(axis=0) == a.min(axis=0), 1.0, sd)


def least_squares(z, zy, raw, y):
    """Coefficients with the least norm; features constant on these rows get 0."""
    coefs = np.zeros(z.shape[1])
    active = raw.max(axis=0) != raw.min(axis=0)
    if active.any() and y.max() != y.min():
        coefs[active] = np.linalg.pinv(z[:, active] - z[:, active].mean(axis=0), rcond=1e-10) @ (zy - zy.mean())
    return coefs


def groups_of(matrices):
    groups = defaultdict(list)
    for r in matrices.collect():
        groups[r.ticker, r.model].append(r)
    for key, rows in groups.items():
        rows.sort(key=lambda r: r.date)
        yield key, rows, np.array([r.features for r in rows]), np.array([r.y for r in rows])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def june(spark, root):
    return list(groups_of(jobs.preparation(spark, root).matrices))


@pytest.fixture(scope="module")
def whole(spark, root):
    return list(groups_of(jobs.preparation(spark, root, "all").matrices))


def test_quadratic_fits_equal_a_direct_solve(spark, root, june):
    found = {(r.ticker, r.model): r for r in jobs.quadratic_fit_panel(spark, root, alpha=0.7).collect()}
    fitted = [g for g in june if len(g[1]) >= 7]
    assert fitted and set(found) == {g[0] for g in fitted}
    for key, rows, raw, y in fitted:
        z, zy, n = scaled(raw), scaled(y), len(y) - int(0.3 * len(y))
        p = z.shape[1]
        terms = np.column_stack([z, *(z[:, i] * z[:, j] for i in range(p) for j in range(i, p))])
        centred = terms[:n] - terms[:n].mean(axis=0)
        weights = np.linalg.solve(centred.T @ centred + 0.7 * np.eye(terms.shape[1]), centred.T @ (zy[:n] - zy[:n].mean()))
        intercept = zy[:n].mean() - terms[:n].mean(axis=0) @ weights
        r = found[key]
        assert r.feature_names == rows[0].feature_names
        assert r.linear + r.products == pytest.approx(weights.tolist(), abs=1e-8)
        assert r.intercept == pytest.approx(intercept, abs=1e-8)
        assert r.r2 == pytest.approx(r2_of(zy[n:], intercept + terms[n:] @ weights), rel=1e-6, abs=1e-6)


def grown(x, y, depth, min_leaf, number=1):
    """Nodes of a tree by trying every split on its own."""
    error, best = ((y - y.mean()) ** 2).sum(), []
    if depth and y.max() != y.min():
        for f in range(x.shape[1]):
            values = np.unique(x[:, f])
            for t in (values[1:] + values[:-1]) / 2:
                low, high = y[x[:, f] <= t], y[x[:, f] > t]
                if min(len(low), len(high)) >= min_leaf:
                    best.append((((low - low.mean()) ** 2).sum() + ((high - high.mean()) ** 2).sum(), f, t))
    if not best or min(best)[0] >= error * (1 - 1e-9):
        return {number: (len(y), None, None, y.mean())}
    _, f, t = next(b for b in best if b[0] <= min(best)[0] + 1e-9 * error)
    below = x[:, f] <= t
    return ({number: (len(y), f, t, y.mean())} | grown(x[below], y[below], depth - 1, min_leaf, 2 * number)
            | grown(x[~below], y[~below], depth - 1, min_leaf, 2 * number + 1))


def test_trees_equal_an_exhaustive_search(spark, root, june):
    found = defaultdict(dict)
    for r in jobs.tree_fit_panel(spark, root).collect():
        found[r.ticker, r.model][r.node] = r
    for key, rows, raw, y in june:
        if len(y) < 7:
            assert key not in found
            continue
        n, names = len(y) - int(0.3 * len(y)), rows[0].feature_names
        want = grown(raw[:n], y[:n], 3, 2)
        assert set(found[key]) == set(want)
        for node, (size, f, t, value) in want.items():
            r = found[key][node]
            assert (r.n_train, r.feature, r.threshold) == (size, None if f is None else names[f], t)
            assert r.value == pytest.approx(value)
        predicted = []
        for row in raw[n:]:
            node = 1
            while want[node][1] is not None:
                node = 2 * node + int(row[want[node][1]] > want[node][2])
            predicted.append(want[node][3])
        assert found[key][1].r2 == pytest.approx(r2_of(y[n:], np.array(predicted)), rel=1e-9, abs=1e-9)


def test_the_search_can_choose_products_and_trees():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(60, 2))
    for y, family in ((x[:, 0] * x[:, 1], "quadratic"), (np.where(x[:, 0] > 0.3, 1.0, -1.0) * 3, "tree")):
        scores = linear.cross_validate(x, y, x, y, linear.contiguous_folds(60))
        assert linear.CANDIDATES[linear.choose_candidate(scores)][1] == family


def test_stored_terms_score_like_the_model_itself(spark):
    draw = np.random.default_rng(2)
    x, days = draw.normal(size=(30, 3)), [f"2024-06-{d:02d}" for d in range(1, 31)]
    y = x[:, 0] * x[:, 1] + (x[:, 2] > 0)
    rows = spark.createDataFrame([("A", "m", d, ["a", "b", "c"], v.tolist(), 0.0) for d, v in zip(days, x)],
                                 "ticker string, model string, date string, feature_names array<string>, features array<double>, y double")
    for fit in (quadratic.fit_quadratic(x, y, y, 0.5), trees.fit_tree(x, y)):
        stored = spark.createDataFrame(
            [("A", "m", ["a", "b", "c"], [0.0] * 3, [1.0] * 3, None, fit.terms(3), fit.intercept, 0.0, 1.0)],
            "ticker string, model string, feature_names array<string>, means array<double>, sds array<double>, coefs array<double>, "
            "terms array<struct<coef:double,factors:array<struct<feature:int,low:double,high:double>>>>, intercept double, "
            "y_mean double, y_sd double")
        found = [r.prediction for r in score_rows(stored, rows).orderBy("date").collect()]
        assert found == pytest.approx(fit.predict(x).tolist(), abs=1e-12)


def test_each_day_is_predicted_as_by_a_fit_of_its_own(spark, root):
    prep = jobs.preparation(spark, root, "all")
    inputs = {r.model: r.features for r in jobs.model_input_lists(spark, root).collect()}
    groups, want = defaultdict(list), {}
    for r in prep.days.collect():
        groups[r.ticker, r.model].append(r)
    for (ticker, model), days in groups.items():
        days.sort(key=lambda r: r.date)
        for at, day in enumerate(days):
            if not (day.has_input and day.has_target):
                continue
            before = days[:at]
            least = max(1, int(0.5 * sum(d.has_input for d in before)))
            kept = [f for f in inputs[model] if sum((d["values"] or {}).get(f) is not None for d in before) >= least]
            fitted = [d for d in before if d.has_input and d.has_target]
            if len(fitted) < 20 or not kept or sum(d.y is not None for d in before) < least:
                continue
            raw = np.array([[d["values"].get(f) or 0.0 for f in kept] for d in fitted])
            y = np.array([d.y or 0.0 for d in fitted])
            sds = np.where(raw.max(axis=0) == raw.min(axis=0), 1.0, raw.std(axis=0))
            coefs = least_squares(scaled(raw), scaled(y), raw, y)
            new = (np.array([day["values"].get(f) or 0.0 for f in kept]) - raw.mean(axis=0)) / sds
            y_sd = y.std() if y.max() != y.min() else 1.0
            want[ticker, model, day.date] = len(fitted), day.y or 0.0, new @ coefs * y_sd + y.mean()
    found = {(r.ticker, r.model, r.date): (r.n_train, r.actual, r.prediction) for r in jobs.walk_forward_backtest(spark, root).collect()}
    assert want and set(found) == set(want)
    for key, (n, actual, prediction) in want.items():
        assert found[key][:2] == (n, actual)
        assert found[key][2] == pytest.approx(prediction, rel=1e-6, abs=1e-6), key


def test_pooled_fits_equal_one_fit_of_all_rows(spark, root, june):
    inputs = {r.model: r.features for r in jobs.model_input_lists(spark, root).collect()}
    rows = defaultdict(lambda: ([], [], defaultdict(int)))
    for (_, model), own, raw, y in june:
        z = np.zeros((len(y), len(inputs[model]) + 1))
        z[:, [inputs[model].index(f) for f in own[0].feature_names]] = scaled(raw)
        z[:, -1] = scaled(y)
        n = len(y) - int(0.3 * len(y))
        rows[model][0].append(z[:n])
        rows[model][1].append(z[n:])
        for f in own[0].feature_names:
            rows[model][2][f] += 1
    found = {(r.model, r.feature): r for r in jobs.cross_ticker_fits(spark, root).collect()}
    assert found and set(found) == {(m, f) for m, (_, _, kept) in rows.items() for f in kept}
    for (model, feature), r in found.items():
        train, test = (np.vstack(part) for part in rows[model][:2])
        coefs = least_squares(train[:, :-1], train[:, -1], train[:, :-1], train[:, -1])
        assert (r.tickers, r.n_train, r.n_test) == (rows[model][2][feature], len(train), len(test))
        assert r.coef == pytest.approx(coefs[inputs[model].index(feature)], abs=1e-8)
        predicted = train[:, -1].mean() + (test[:, :-1] - train[:, :-1].mean(axis=0)) @ coefs
        assert r.r2 == pytest.approx(r2_of(test[:, -1], predicted), abs=1e-8)


def test_forecasts_and_confidence(spark, root, whole):
    forecasts = {(r.ticker, r.model): r for r in jobs.next_day_forecast(spark, root).collect()}
    confidence = {(r.ticker, r.model, r.feature): r for r in jobs.coefficient_confidence(spark, root).collect()}
    assert set(forecasts) == {key for key, _, _, y in whole if len(y) >= 8}
    assert len(confidence) == sum(raw.shape[1] for _, _, raw, y in whole if len(y) >= 7)
    for key, rows, raw, y in whole:
        if key in forecasts:
            r, x, after = forecasts[key], raw[:-1], y[1:]
            z, zy, n = scaled(x), scaled(after), len(x) - int(0.3 * len(x))
            coefs = least_squares(z[:n], zy[:n], x[:n], after[:n])
            predicted = zy[:n].mean() + (z[n:] - z[:n].mean(axis=0)) @ coefs
            assert (r.last_date, r.last_y, r.n) == (rows[-1].date, y[-1], len(x))
            assert r.r2 == pytest.approx(r2_of(zy[n:], predicted), rel=1e-6, abs=1e-6)
            assert r.naive_r2 == pytest.approx(r2_of(after[n:], y[:-1][n:]), rel=1e-9, abs=1e-9)
            sds = np.where(x.max(axis=0) == x.min(axis=0), 1.0, x.std(axis=0))
            new = (raw[-1] - x.mean(axis=0)) / sds @ least_squares(z, zy, x, after)
            assert r.forecast == pytest.approx(new * (after.std() if after.max() != after.min() else 1) + after.mean(), rel=1e-6, abs=1e-6)
        if len(y) >= 7:
            z, zy, months = scaled(raw), scaled(y), np.array([r.date.strftime("%Y%m") for r in rows])
            g = len(set(months))
            coefs = least_squares(z, zy, raw, y)
            without = np.array([least_squares(z[months != m], zy[months != m], raw[months != m], y[months != m])
                                for m in sorted(set(months)) if g > 1])
            for i, f in enumerate(rows[0].feature_names):
                r = confidence[*key, f]
                assert r.months == g and r.coef == pytest.approx(coefs[i], abs=1e-7)
                if g == 1:
                    assert r.std_error is None and r.t is None
                else:
                    error = np.sqrt((g - 1) / g * ((without[:, i] - without[:, i].mean()) ** 2).sum())
                    assert r.std_error == pytest.approx(error, abs=1e-7)


def test_forward_selection_equals_trying_every_fit():
    draw = np.random.default_rng(6)
    x = draw.normal(size=(80, 6))
    x[:, 5] = x[:, 0]  # a copy under a later name is never better
    y = 2 * x[:, 3] - x[:, 0] + 0.5 * draw.normal(size=80)
    x, y = x - x.mean(axis=0), y - y.mean()
    names = ["f", "e", "d", "c", "b", "g"]
    chosen, r2 = moments.select_forward(x.T @ x, x.T @ y, y @ y, names, 4)
    taken = []
    for step, pick in enumerate(chosen):
        tried = {i: 1 - ((y - x[:, taken + [i]] @ np.linalg.lstsq(x[:, taken + [i]], y)[0]) ** 2).sum() / (y @ y)
                 for i in range(6) if i not in taken}
        assert pick == min((i for i in tried if tried[i] >= max(tried.values()) - 1e-9), key=lambda i: names[i])
        assert r2[step] == pytest.approx(tried[pick])
        taken.append(pick)
    assert chosen[:2] == [3, 0] and 5 not in chosen


def test_proposed_dictionary_explains_the_pooled_targets(spark, root, out_dir):
    found = defaultdict(list)
    for r in sorted(jobs.propose_model_dictionary(spark, root, 4, out_dir).collect(), key=lambda r: r.step):
        found[r.target_field, r.bound].append(r)
    cells = defaultdict(lambda: defaultdict(dict))
    lines = jobs.typed_observations(spark, root).where(F.col("date").isNotNull()).collect()
    for r in sorted(lines, key=lambda r: (r.row_seq, r.source_file)):
        cells[r.ticker][r.date][r.field] = r
    roles = {(r.field, r.role) for r in dictionaries.exact_roles(Tables(spark, root).field_roles).collect()}
    inputs = sorted(f for f, role in roles if role == "Input")
    assert found
    for (field, bound), steps in found.items():
        xs, ys = [], []
        for days in cells.values():
            own = [(([c[f].alert_value if f in c else None for f in inputs]), getattr(c[field], f"{bound}_value"))
                   for c in days.values() if field in c]
            own = [(x, y) for x, y in own if y is not None and any(v is not None for v in x)]
            if own:
                xs.append(scaled(np.array([[v or 0.0 for v in x] for x, _ in own])))
                ys.append(scaled(np.array([y for _, y in own])))
        x, y = np.vstack(xs), np.concatenate(ys)
        taken = [inputs.index(r.feature) for r in steps]
        assert [r.step for r in steps] == list(range(1, len(steps) + 1)) and len(set(taken)) == len(taken)
        for n in range(1, len(taken) + 1):
            coefs = np.linalg.lstsq(x[:, taken[:n]], y)[0]
            r2 = 1 - ((y - x[:, taken[:n]] @ coefs) ** 2).sum() / (y @ y)
            assert steps[n - 1].r2 == pytest.approx(r2, abs=1e-8)
        assert [r.coef for r in steps] == pytest.approx(coefs.tolist(), abs=1e-7)
        gains = [1 - ((y - x[:, [i]] @ np.linalg.lstsq(x[:, [i]], y)[0]) ** 2).sum() / (y @ y)
                 for i in range(len(inputs)) if inputs[i] != field]
        assert steps[0].r2 == pytest.approx(max(gains), abs=1e-8)
    written = dictionaries.scan_model_dictionary(spark.read.csv(f"{out_dir}/model_dictionary.csv", header=True, escape='"').select(
        F.monotonically_increasing_id().alias("line_no"), F.col("Targets").alias("targets"), F.col("Inputs").alias("inputs")))
    assert {(r.target_field, r.bound, r.feature_pos, r.feature) for r in written.collect()} == {
        (r.target_field, r.bound, r.step, r.feature) for steps in found.values() for r in steps}
