"""Query plan and scalability checks for problems that only show up at cluster scale."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from shelfcast.models.training_set import TrainingSet
from shelfcast.operators import panel, ranking, sales
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.plans import errors, examples, runs, scoring, synthetic
from shelfcast.plans.inputs import Inputs
from shelfcast.runtime import materialize, shared_folder, get_shuffle_partitions
from shelfcast.settings import CATEGORY_COL
from shelfcast.sources.metric_logs import read_metric_log
from shelfcast.streaming.runs import deduplicate_before_shuffle
from tests.frames import session_settings, collect_sorted_tuples

JIT_LIMIT_BYTES = 8000
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_build_panel_shuffles_once_before_gap_filling(spark, small_dir):
    daily_df = materialize(Inputs(spark, small_dir).shop_days(), "days")
    plan = get_executed_plan(panel.build_panel(daily_df))
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert plan.index("Generate") < plan.index("Exchange")


def test_examples_are_built_in_jvm_after_last_shuffle(spark, small_dir):
    plan = get_executed_plan(examples.condition_vector(spark, small_dir))
    assert plan.rindex("slice(") < plan.index("Exchange")
    assert not re.search("Python|Arrow|SinglePartition|lambdafunction", plan)


def test_scans_push_down_filters_and_prune_columns(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(Inputs(spark, small_dir).shop_panel())
    assert "EqualTo(order_status,delivered)" in plan
    assert not re.search("review_comment|seller_id|review_creation_date", plan)


@pytest.mark.parametrize(
    "query",
    [
        examples.condition_vector,
        scoring.naive_baselines,
        scoring.evaluate_model,
        errors.all_metrics,
        errors.pinball_loss,
        synthetic.sample_quality,
        synthetic.conditioning_fidelity,
        synthetic.draw_diversity,
    ],
)
def test_codegen_methods_stay_below_jit_limit(spark, small_dir, query, capsys):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        query(spark, small_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES


@pytest.mark.parametrize(
    "query", [runs.validation_table, runs.compare_runs, runs.best_epochs]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(query(spark, small_dir))
    )


def test_hot_order_key_triggers_skew_join(spark):
    orders = spark.range(20_000).selectExpr(
        "string(id) AS order_id",
        "'delivered' AS order_status",
        "TIMESTAMP_NTZ'2018-01-01' AS order_purchase_timestamp",
    )
    reviews = orders.selectExpr(
        "order_id",
        "4D AS review_score",
        "1L AS review_seq",
        "NULL AS review_creation_date",
    )
    items = spark.range(30_000).selectExpr(
        "string(IF(id < 20000, id, 7)) AS order_id", "sin(id) AS price"
    )
    with session_settings(spark, CLUSTER_LIKE_CONF):
        delivered_df = sales.delivered_items(orders, items, reviews)
        totals_df = delivered_df.agg(F.count("review_score"), F.sum("price"))
        assert totals_df.collect()[0][0] == 30_000
        assert "skew=true" in get_executed_plan(totals_df)


def test_hot_product_key_triggers_skew_join(spark):
    products = spark.range(20_000).selectExpr(
        "string(id) AS product_id", f"hex(id) AS {CATEGORY_COL}"
    )
    items = spark.range(30_000).selectExpr(
        "string(IF(id < 20000, id, 7)) AS product_id", "sin(id) AS price"
    )
    with session_settings(spark, CLUSTER_LIKE_CONF):
        totals_df = sales.join_products(items, products).agg(
            F.count(CATEGORY_COL), F.sum("price")
        )
        assert totals_df.collect()[0][0] == 30_000
        assert "skew=true" in get_executed_plan(totals_df)


def test_large_log_file_triggers_skew_join(spark, tmp_path):
    lines = (f"{step},{step / 7}" for step in range(30_000))
    (tmp_path / "large.csv").write_text("\n".join(["step,g_loss", *lines]))
    (tmp_path / "small.csv").write_text("g_loss,step\n1,1\n")
    with session_settings(
        spark, {**CLUSTER_LIKE_CONF, "spark.sql.files.maxPartitionBytes": "100k"}
    ):
        count_df = read_metric_log(spark, str(tmp_path)).agg(F.count("g_loss"))
        assert count_df.collect()[0][0] == 30_001
        assert "skew=true" in get_executed_plan(count_df)


def test_items_are_partially_aggregated_before_shuffle_by_product(spark, small_dir):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        plan = get_executed_plan(Inputs(spark, small_dir).shop_days(CATEGORY_COL))
    downstream_plan = plan[: plan.index("order_id")]
    first_shuffle_pos = downstream_plan.rindex("Exchange hashpartitioning(product_id")
    assert "partial_sum" in downstream_plan[first_shuffle_pos:].split("\n")[1]


def test_get_shuffle_partitions_returns_default_when_unset(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    assert get_shuffle_partitions(session) == 200


def test_ranking_splits_hot_key_with_duplicates_across_blocks(spark):
    df = spark.range(0, 9000, numPartitions=12).selectExpr(
        "IF(id % 3 > 0, 'hot', nullif(string(id % 4), '0')) AS name",
        "IF(id % 3 = 1, 77, nullif(hash(id) % 5000, 0)) AS value",
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 9}):
        blocks_df = ranking.sort_into_blocks(df, ["name", "value"])
        ranked_df = ranking.with_position(df, ["name"], ["value"])
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(blocks_df.groupBy("block").count())
        )
        < 1600
    )
    expected_df = df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY name ORDER BY value NULLS LAST) AS position",
        "count(*) OVER (PARTITION BY name) AS group_size",
    )
    assert collect_sorted_tuples(ranked_df) == collect_sorted_tuples(expected_df)


def test_deduplicate_before_shuffle_removes_partition_skew(spark):
    def get_max_partition_size(df):
        by_partition = df.repartition(16, "output_id").groupBy(F.spark_partition_id())
        return by_partition.count().agg(F.max("count")).first()[0]

    outputs = spark.range(9000).selectExpr("IF(id % 3 = 0, 0, id) AS output_id")
    assert get_max_partition_size(outputs) > 3000
    assert get_max_partition_size(deduplicate_before_shuffle(outputs)) < 500


def test_deduplicate_before_shuffle_distinguishes_large_ids_when_nulls_are_present(
    spark,
):
    outputs = spark.range(0, 10, numPartitions=1)
    outputs = outputs.selectExpr(f"{2**60} + nullif(id % 5, 0) AS output_id")
    output_ids = [
        row.output_id for row in deduplicate_before_shuffle(outputs).collect()
    ]
    assert output_ids == [None, *range(2**60 + 1, 2**60 + 5)]


def test_broadcast_if_small_respects_row_limit(spark):
    lookup_df = spark.range(10)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for max_rows, expected_join in (
            (10, "BroadcastHashJoin"),
            (9, "SortMergeJoin"),
        ):
            joined_df = spark.range(100).join(
                broadcast_if_small(lookup_df, max_rows), "id"
            )
            assert (
                expected_join in get_executed_plan(joined_df)
                and joined_df.count() == 10
            )


def test_retried_task_is_counted_once(spark, small_dir):
    def count_after_retry(train, val):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")
        return {"n": len(train.inputs)}

    example_set = Inputs(spark, small_dir).custom_examples()
    with TrainingSet(
        example_set.table(), ["sales_history"], example_set.spec
    ) as training_set:
        assert training_set.total(count_after_retry) == {"n": training_set.n_train}


def test_cache_survives_closing_identical_training_set(spark, examples):
    n_udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda target: n_udf_calls.add(1) or target, "array<double>")
    df = examples.table("val").withColumn("target_sales", counting_udf("target_sales"))
    with TrainingSet(df, ["sales_history"], examples.spec) as training_set:
        with TrainingSet(df, ["sales_history"], examples.spec):
            pass
        n_calls_before = n_udf_calls.value
        assert training_set.total(lambda train, val: {"n": len(val.inputs)}) == {
            "n": training_set.n_val
        }
        assert n_udf_calls.value == n_calls_before > 0


def test_materialize_writes_to_shared_folder(spark):
    (path,) = materialize(spark.range(1, numPartitions=1), "probe").inputFiles()
    assert shared_folder(spark).removeprefix("file:") in path
