"""Tests for physical plan properties that determine whether jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from riskwatch.operators import applications, joins
from riskwatch.operators.features import with_features
from riskwatch.plans import delayed_labels, monitoring
from riskwatch.plans.applications import score_application_requests
from riskwatch.sources.registry import serving_model
from riskwatch.sources.tables import read_table


@pytest.fixture
def final_plan(capsys, configure):
    """Provide a function that executes a DataFrame and returns its final AQE plan."""
    configure("spark.sql.maxMetadataStringLength", "2000")
    configure("spark.sql.debug.maxToStringFields", "200")

    def execute_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.rsplit("== Initial Plan ==", 1)[0]

    return execute_and_explain


def scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    return [{field.split(":")[0] for field in schema.split(",")} for schema in schemas]


def test_drift_reports_reuse_materialized_distributions(
    spark, small_tables, final_plan
):
    plan = final_plan(monitoring.build_drift_cohorts(spark, small_tables).distributions)
    assert "ExistingRDD" in plan and not re.search("Exchange|Window", plan)


def test_psi_bin_detail_assigns_bins_once(spark, small_tables, monkeypatch, capsys):
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    monitoring.psi_bin_detail(spark, small_tables).explain()
    assert capsys.readouterr().out.count("element_at(edges") == 1


def test_requests_are_deduplicated_and_checkpointed_once(
    spark, small_tables, monkeypatch, capsys
):
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    score_application_requests(spark, small_tables)
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") == plans.count("Exchange") == 1


def test_delayed_label_reports_push_down_date_filter_and_prune_columns(
    spark, small_tables, final_plan
):
    plan = final_plan(delayed_labels.threshold_sweep(spark, small_tables))
    assert re.search(r"PushedFilters: \[.*LessThan\(received_at,2026-10-16", plan)
    assert [len(columns) for columns in scanned_columns(plan)] == [4, 4]


def test_filter_on_accepted_requests_does_not_reparse_json(
    spark, small_tables, final_plan
):
    requests_df = read_table(spark, small_tables, "application_requests")
    plan = final_plan(
        applications.get_accepted_applications(
            applications.validate_requests(requests_df)
        )
    )
    assert plan.count("from_json(") == 1 and "Python" not in plan


def test_filter_on_score_does_not_reevaluate_scoring_udf(
    spark, small_tables, final_plan
):
    loans_df = with_features(read_table(spark, small_tables, "loans"))
    flagged_df = (
        serving_model(spark, small_tables).score(loans_df).filter("score > 0.2")
    )
    plan = final_plan(flagged_df.agg(F.sum("score")))
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


def test_lookup_uses_broadcast_join_if_small_and_skew_join_otherwise(
    spark, final_plan, configure, monkeypatch
):
    df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(30_000).groupBy(F.col("id").alias("key")).count()
    assert "BroadcastHashJoin" in final_plan(
        df.join(joins.prepare_lookup_table(lookup_df), "key", "left")
    )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    configure("spark.sql.shuffle.partitions", "40")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    assert "skew=true" in final_plan(
        df.join(joins.prepare_lookup_table(lookup_df), "key", "left")
    )


def test_lookup_with_few_rows_but_large_values_is_not_broadcast(
    spark, final_plan, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    for value_expr in ("repeat('é', 300)", "array(repeat('x', 600))"):
        lookup_df = spark.range(3).selectExpr(
            "id", f"if(id > 0, {value_expr}, NULL) AS note"
        )
        assert "SortMergeJoin" in final_plan(
            spark.range(50).join(joins.prepare_lookup_table(lookup_df), "id")
        )
