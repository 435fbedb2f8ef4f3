"""Tests for merging deliveries with too many account keys to broadcast."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskwatch.operators import joins
from riskwatch.operators.deliveries import merge_deliveries
from riskwatch.schema import LOAN_COLUMNS
from riskwatch.session import create_small_dataframe
from tests.builders import make_loan


def make_numbered_loans(ids_df):
    template_df = create_small_dataframe(
        ids_df.sparkSession, [make_loan()], LOAN_COLUMNS
    ).drop("loan_account_no")
    accounts_df = ids_df.selectExpr("if(id < 0, NULL, 'A' || id) AS loan_account_no")
    return accounts_df.crossJoin(F.broadcast(template_df))


def count_shuffled_records(spark, job_group):
    tracker = spark.sparkContext.statusTracker()
    jvm_sc = spark.sparkContext._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def test_merge_does_not_shuffle_unmatched_existing_rows(spark, as_if_large):
    existing_df = make_numbered_loans(spark.range(-5000, 20_000))
    lineage_columns = {
        "file_id": F.lit(1),
        "line_no": F.lit(2),
        "delivered_at": F.lit(datetime(2026, 1, 1)),
    }
    incoming_df = make_numbered_loans(spark.range(19_900, 20_050)).withColumns(
        lineage_columns
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "merge")
    try:
        action_counts = Counter(
            row.action for row in merge_deliveries(existing_df, incoming_df).collect()
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert action_counts == {"kept": 24_900, "updated": 100, "inserted": 50}
    assert 0 < count_shuffled_records(spark, "merge") < 2000


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_saturated_bloom_filter_preserves_rows_without_false_negatives(
    spark, monkeypatch, kind
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 4)
    df = spark.range(2000).selectExpr("nullif(id % 1000, 0) AS key")
    keys_df = spark.range(0, 1000, 10).selectExpr(f"{kind}(id) AS key")
    candidates, unmatched = (
        split_df.collect()
        for split_df in joins.split_by_bloom_filter(df, keys_df, "key")
    )
    assert Counter(candidates + unmatched) == Counter(df.collect())
    assert not set(unmatched) & set(keys_df.collect())
