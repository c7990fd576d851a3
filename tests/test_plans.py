"""Plan shapes that matter at scale."""

import os

import pytest

from panelfit import jobs
from panelfit.operators import fitting
from panelfit.sources.tables import Tables
from panelfit.streaming import streams


@pytest.fixture
def no_broadcast(spark):
    """Joins as they are planned when neither side is small."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_dictionary_join_is_broadcast(spark, data_dir):
    plan = _plan(jobs.route_observations(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_preparation_and_fit_have_no_single_partition_step(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for df in (jobs.prepare_model_matrices(spark, root), jobs.fit_ols_panel(spark, root),
               jobs.group_status(spark, root), jobs.normalize_observations(spark, root)):
        plan = _plan(df)
        assert "SinglePartition" not in plan
        assert "BatchEvalPython" not in plan


def test_fit_is_arrow_batched_and_reuses_the_group_partitioning(spark, data_dir):
    prep = jobs.preparation(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(fitting.fit_groups(prep.matrices))
    assert "ArrowEvalPython" in plan
    above_cache = plan.split("InMemoryRelation")[0]
    assert "Exchange hashpartitioning" not in above_cache.replace("BroadcastExchange", "")


def test_month_filter_reaches_the_scan(spark, data_dir):
    df = jobs.scan_observation_month(spark, os.path.join(data_dir, "sf0.001"))
    assert "StringEndsWith(source_file,202406.csv)" in _plan(df)


def test_each_group_is_fitted_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for df in (jobs.fit_ols(spark, root), jobs.fit_ols_panel(spark, root)):
        final = _plan(df).split("== Initial Plan ==")[0]
        assert final.count("ArrowEvalPython") == 1


def test_common_columns_shuffle_only_lines_of_role_fields(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for df in (jobs.find_common_features(spark, root), jobs.common_features_by_month(spark, root)):
        joins = [line for line in df._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Join LeftSemi" in line]
        by_load = [line for line in joins if "loaded_at" in line]
        assert by_load and len(by_load) == len([line for line in joins if "alert_filter_name" in line])


def test_lines_are_shuffled_once_however_many_files_there_are(spark, data_dir, no_broadcast):
    plan = _plan(jobs.duplicate_cell_report(spark, os.path.join(data_dir, "sf0.001"))).split("== Initial Plan ==")[0]
    assert "SortMergeJoin" not in plan
    # Besides the lines, only the loads of files: once by file, once by ticker.
    assert plan.count("Exchange hashpartitioning") == 3


def test_days_are_not_sorted_to_find_their_group(spark, data_dir, no_broadcast):
    above_cache = _plan(jobs.period_label(spark, os.path.join(data_dir, "sf0.001"))).split("InMemoryRelation")[0]
    assert "ShuffledHashJoin" in above_cache and "SortMergeJoin" not in above_cache


def test_merging_loads_keeps_buckets_apart(spark, data_dir, no_broadcast):
    lines = Tables(spark, os.path.join(data_dir, "sf0.001")).observations.selectExpr(
        "pmod(xxhash64(source_file), 16L) AS bucket", "source_file", "loaded_at", "line_no", "false AS bad")
    merged = streams._latest_load_lines(lines.withColumn("bucket", lines.bucket.cast("int")), 16)
    assert merged.rdd.getNumPartitions() == 16
    for rows in merged.select("bucket").rdd.glom().collect():
        assert len({r.bucket for r in rows}) <= 1


def test_common_columns_read_the_lines_once(spark, data_dir):
    plan = jobs.common_features_by_month(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.split("\n") if "Join LeftSemi" in line and "loaded_at" in line]) == 1


def test_value_history_shuffles_lines_once(spark, data_dir, no_broadcast):
    plan = _plan(jobs.observation_value_history(spark, os.path.join(data_dir, "sf0.001"))).split("== Initial Plan ==")[0]
    assert "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 3


def test_score_change_fits_each_group_once(spark, data_dir):
    plan = _plan(jobs.score_change_month_over_month(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.split("== Initial Plan ==")[0].count("ArrowEvalPython") == 1


def test_proposal_shuffles_only_lines_of_role_fields(spark, data_dir, monkeypatch):
    proposals = []
    monkeypatch.setattr(jobs, "materialize", lambda df: proposals.append(df) or df)
    monkeypatch.setattr(jobs.export, "write_model_dictionary", lambda *_: None)
    jobs.propose_model_dictionary(spark, os.path.join(data_dir, "sf0.001"))
    plan = proposals[0]._jdf.queryExecution().optimizedPlan().toString()
    assert [line for line in plan.split("\n") if "Join LeftSemi" in line and "alert_filter_name" in line]


def _sorts_of_days(df):
    final = _plan(df).split("== Initial Plan ==")[0]
    return [line for line in final.split("\n") if "- Sort [" in line and "date#" in line]


def test_repeated_cells_are_found_with_one_sort(spark, data_dir):
    assert len(_sorts_of_days(jobs.duplicate_cell_report(spark, os.path.join(data_dir, "sf0.001")))) == 1


def test_common_columns_sort_cells_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for df in (jobs.find_common_features(spark, root), jobs.common_features_by_month(spark, root)):
        assert len(_sorts_of_days(df)) == 1


def test_walk_forward_hands_over_each_group_as_one_flat_array(spark, data_dir):
    plan = jobs.walk_forward_backtest(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "flatten(" in plan


def test_proposal_hands_over_each_ticker_as_flat_arrays(spark, data_dir, monkeypatch):
    proposals = []
    monkeypatch.setattr(jobs, "materialize", lambda df: proposals.append(df) or df)
    monkeypatch.setattr(jobs.export, "write_model_dictionary", lambda *_: None)
    jobs.propose_model_dictionary(spark, os.path.join(data_dir, "sf0.001"))
    assert proposals[0]._jdf.queryExecution().optimizedPlan().toString().count("flatten(") == 2
