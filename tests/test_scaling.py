"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re
import subprocess
import sys
from datetime import datetime, timedelta
from functools import partial
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, desc, lit

from spendcurve.modelling.bootstrap import resampled_moments
from spendcurve.modelling.clusters import channel_mixes
from spendcurve.modelling.moments import partial_moments
from spendcurve.operators.rollups import with_period_position
from spendcurve.operators.skew import (
    attach,
    explode_range,
    join_summary,
    semi_join_keys,
    compute_salt_counts,
    running_totals,
    repartition_small_scan,
)
from spendcurve.plans import (
    advertisers,
    diagnostics,
    history,
    inputs,
    portfolio,
    profiles,
    quality,
    requests,
    scenarios,
    uploads,
    variants,
)
from spendcurve.sources.workspace import (
    glob_paths,
    materialize,
    passing_dir,
    get_shared_dir,
)
from spendcurve.streaming.feeds import await_all, read_feed
from spendcurve.streaming.totals import maintain_totals
from tests.support.compare import assert_rows
from tests.support.datasets import Dataset, make_campaign_row


def _get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def whole_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    settings({"spark.sql.debug.maxToStringFields": "99"})


def test_running_totals_split_skewed_group_and_stay_exact(spark, many_tasks):
    skewed_key_expr = "IF(id < 3000, NULL, id % 7) AS key"
    df = spark.range(6000).selectExpr(skewed_key_expr, "id", "id / 100 AS cost")
    result = running_totals(df, ["key"], [desc("id")], spent="cost")
    expected = []
    for key in (None, *range(7)):
        ids = [n for n in reversed(range(6000)) if key == (None if n < 3000 else n % 7)]
        totals = enumerate(zip(ids, accumulate(ids)), start=1)
        expected += [
            (key, n, n / 100, position, cents / 100) for position, (n, cents) in totals
        ]
    assert_rows(result, expected)
    partition_ids = (
        result.filter("key IS NULL").selectExpr("spark_partition_id()").distinct()
    )
    assert partition_ids.count() > 3


@pytest.mark.parametrize("join", [partial(attach, spread=["id"]), join_summary])
def test_aqe_splits_skewed_join_before_aggregation(spark, many_tasks, settings, join):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id % 1000) AS key", "id"
    )
    counts_df = df.groupBy("key").count()
    joined_df = join(df, counts_df, ["key"]).groupBy("key").max("count", "id")
    assert "skew=true" in _get_final_plan(joined_df)
    assert_rows(joined_df.select("key", "`max(count)`"), counts_df.collect())


@pytest.mark.parametrize("spread", [[], ["id"]])
@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_semi_join_respects_broadcast_limit(
    spark, monkeypatch, spread, limit, is_broadcast
):
    monkeypatch.setattr("spendcurve.operators.skew.MAX_BROADCAST_KEYS", limit)
    df = spark.range(20).selectExpr("nullif(id % 5, 0) AS key", "id")
    keys_df = spark.createDataFrame([(None,), (2,), (9,)], "key BIGINT")
    matched_df = semi_join_keys(df, keys_df, spread)
    assert ("BroadcastHashJoin" in _get_final_plan(matched_df)) == is_broadcast
    assert_rows(matched_df, [(n % 5 or None, n) for n in range(20) if n % 5 in (0, 2)])


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_cross_join_respects_broadcast_limit(
    spark, many_tasks, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr("spendcurve.operators.skew.MAX_BROADCAST_KEYS", limit)
    joined_df = attach(spark.range(5), spark.range(3).toDF("other"), [], ["id"])
    assert ("Broadcast" in _get_final_plan(joined_df)) == is_broadcast
    assert_rows(joined_df, [(n, other) for n in range(5) for other in range(3)])


def test_computed_salts_apply_only_to_hot_key(spark, many_tasks):
    df = spark.range(6000).selectExpr("IF(id % 4 > 0, 0, id) AS key", "id")
    salt_counts = compute_salt_counts(df, ["key"])
    assert_rows(salt_counts, [(0, 10)])
    joined_df = attach(
        df, df.groupBy("key").count(), ["key"], ["id"], salts=salt_counts
    )
    rows = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted(row.id for row in rows) == list(range(6000))
    assert len({row.task for row in rows if row.key == 0}) > 4


def test_daily_and_resampled_moments_span_many_partitions(spark, many_tasks):
    period = "timestamp_ntz'2023-01-01' + make_dt_interval(id) AS period"
    cells = spark.range(730).selectExpr(
        "1 AS key", period, "'A' AS channel", "1d * id AS spend"
    )
    cells = cells.withColumn("revenue", 2 * col("spend"))
    for moments_df in (
        partial_moments(cells),
        partial_moments(cells, ["key"]),
        resampled_moments(cells, 1000),
    ):
        assert moments_df.selectExpr("spark_partition_id()").distinct().count() >= 8


def test_channel_mix_contains_only_segment_channels(spark, many_tasks):
    facts = spark.range(3000).selectExpr(
        "id DIV 2 AS key", "string(id) AS channel", "1d AS cost"
    )
    assert_rows(channel_mixes(facts, ["key"]).selectExpr("size(mix)"), [(2,)] * 1500)


def test_only_scans_with_few_splits_are_repartitioned(spark):
    n_cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_scan(spark.range(99, numPartitions=1)).rdd.getNumPartitions()
        == n_cores
    )
    assert "Exchange" not in _get_final_plan(
        repartition_small_scan(spark.range(99, numPartitions=n_cores))
    )


def test_campaigns_in_few_splits_are_parsed_by_all_cores(spark, data, settings):
    def count_partitions():
        return inputs.read_campaigns(spark, data.dir).rdd.getNumPartitions()

    assert count_partitions() == 1
    cells = inputs.advertiser_cells(spark, data.dir).collect()
    n_bytes = Path(data.dir, "campaigns.parquet").stat().st_size
    settings({"spark.sql.files.maxPartitionBytes": str(n_bytes // 2 + 1)})
    assert count_partitions() == max(spark.sparkContext.defaultParallelism, 2)
    assert_rows(inputs.advertiser_cells(spark, data.dir), cells)


def _capture_file_scans(spark, action):
    """Run ``action`` and return the format and location of every file scan in its queries."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.range(1).count()
    listener_bus.waitUntilEmpty()
    first_execution_id = status_store.executionsList().last().executionId() + 1
    action()
    listener_bus.waitUntilEmpty()
    execution_ids = range(
        first_execution_id, status_store.executionsList().last().executionId() + 1
    )
    graphs = [
        status_store.planGraph(n).allNodes()
        for n in execution_ids
        if status_store.execution(n).isDefined()
    ]
    nodes = "\n".join(
        graph.apply(n).desc() for graph in graphs for n in range(graph.size())
    )
    return re.findall(r"^FileScan (\w+) .*Location: .*?\[(.*?)\]", nodes, re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "n_text_scans"),
    [
        (quality.clean_campaign_facts, 0),
        (advertisers.advertiser_response_models, 0),
        (advertisers.advertiser_budget_reports, 0),
        (profiles.missing_roi_imputation, 0),
        (portfolio.budget_report, 2),
    ],
)
def test_multi_output_jobs_read_campaigns_once(
    spark, tmp_path, whole_plans, job, n_text_scans
):
    Dataset.write(
        tmp_path,
        campaigns=[
            make_campaign_row("2024-01-01", "A", cost, "1") for cost in ("$1,000", "5%")
        ],
    )
    scans = _capture_file_scans(spark, lambda: job(spark, str(tmp_path)).collect())
    assert sum(location.endswith("campaigns.parquet") for _, location in scans) == 1
    assert sum(file_format != "parquet" for file_format, _ in scans) == n_text_scans


def test_totals_and_quarantine_read_their_feed_once(spark, odd_data, tmp_path):
    spark.read.parquet(f"{odd_data.dir}/campaigns.parquet").write.parquet(
        f"{tmp_path}/feed"
    )
    query = maintain_totals(
        read_feed(spark, f"{tmp_path}/feed", "campaigns", 9), str(tmp_path)
    )
    await_all(query)
    assert sum(batch.numInputRows for batch in query.recentProgress) == len(
        odd_data.campaigns
    )


def test_scenario_allocation_scans_sorted_partitions_three_times(spark, odd_data):
    plan = (
        scenarios.scenario_allocation(spark, odd_data.dir)
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert plan.toString().count("LogicalRDD") == 3


def test_period_positions_span_weeks_and_handle_null_keys(spark, many_tasks):
    periods = [datetime(2024, 1, 1) + timedelta(hours=31 * n) for n in range(40)]
    rows = [
        (key, period, channel)
        for key in (None, 1)
        for period in periods
        for channel in "ab"
    ]
    cells = spark.createDataFrame(rows, "key INT, period TIMESTAMP_NTZ, channel STRING")
    result = with_period_position(cells, ["key"]).select(
        *cells.columns, "position", "n_periods"
    )
    assert_rows(result, [(*row, periods.index(row[1]) + 1, 40) for row in rows])


def test_explode_range_emits_all_values_of_large_range(spark):
    result = explode_range(spark.range(1), lit(5), lit(25_005), "n")
    assert_rows(result.select("n"), [(n,) for n in range(5, 25_006)])


@pytest.mark.parametrize(
    "job",
    [
        advertisers.mroi_ranking,
        requests.financial_summary,
        requests.plan_line_mroi,
        diagnostics.rolling_window_models,
        diagnostics.allocation_stability,
        diagnostics.channel_collinearity,
        history.channel_list,
        history.performance_rollup,
        history.historical_performance,
    ],
)
def test_campaigns_are_scanned_and_parsed_once_with_column_pruning(
    spark, odd_data, whole_plans, job
):
    plan = _get_final_plan(job(spark, odd_data.dir))
    scans = re.findall(r"campaigns\.parquet.*ReadSchema: struct<(.*)>", plan)
    assert [re.findall(r"(\w+):", scan) for scan in scans] == [
        ["advertiser_id", "campaign_date", "channel_used", "acquisition_cost", "roi"]
    ]
    assert plan.count("as timestamp_ntz)") == 1
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )

    pre_shuffle_plan = plan[: plan.index("campaigns.parquet")].rpartition("Exchange")[2]
    assert "partial_" in pre_shuffle_plan or "functions=[]" in pre_shuffle_plan
    assert "MapInArrow" not in pre_shuffle_plan


def test_top_campaigns_applies_group_limit_before_shuffle(spark, odd_data, whole_plans):
    plan = _get_final_plan(history.top_campaigns(spark, odd_data.dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan)
    assert re.search(r"PushedFilters: .*IsNotNull\(campaign_id\)", plan)


def test_upload_validation_avoids_shuffles_and_python_udfs(spark, odd_data):
    plan = _get_final_plan(uploads.upload_validation(spark, odd_data.dir))
    assert not re.search("Exchange|Arrow|Python", plan)


def test_sketches_are_merged_instead_of_rescanning(spark, odd_data):
    assert (
        _get_final_plan(profiles.approx_active_campaigns(spark, odd_data.dir)).count(
            "FileScan"
        )
        == 1
    )


def test_arrow_kernels_deserialize_without_package_installed(
    spark, odd_data, tmp_path, monkeypatch
):
    dataframe_cls, kernels = type(spark.range(1)), []

    def capture_kernel(df, kernel, schema, map_in_arrow=dataframe_cls.mapInArrow):
        kernels.append(kernel)
        return map_in_arrow(df, kernel, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", capture_kernel)
    for job in (
        diagnostics.allocation_stability,
        diagnostics.bootstrap_coefficient_intervals,
        variants.carryover_models,
        variants.saturation_shape_fit,
        variants.hierarchical_response_model,
    ):
        job(spark, odd_data.dir)
    script = "import pickle, sys; sys.modules['spendcurve'] = None; pickle.load(sys.stdin.buffer)"
    pickled_kernels = cloudpickle.dumps(kernels)
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_kernels, cwd=tmp_path, check=True
    )


def test_materialize_checkpoints_to_shared_dir(spark):
    checkpointed_rdd = materialize(spark.range(3))._jdf.queryExecution().logical().rdd()
    assert get_shared_dir(spark) in checkpointed_rdd.getCheckpointFile().get()


def test_temp_dir_cleanup_preserves_other_temp_dirs(spark):
    with passing_dir(spark, "passing") as outer_dir:
        with passing_dir(spark, "passing") as inner_dir:
            spark.range(1).write.parquet(f"{inner_dir}/table")
        (remaining_dir,) = glob_paths(spark, get_shared_dir(spark), "passing-*")
        assert remaining_dir.endswith(outer_dir)


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
