"""Tests for the cost of preprocessing before tree training."""

import numpy as np
from riskwatch.operators import selection


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_quantile_bucket_refinement_limits_full_scans(spark, monkeypatch):
    monkeypatch.setattr(selection, "BUCKET_BUDGET", 5)
    df = spark.range(20_000).selectExpr("0 AS series", "double(1e9 + id) AS value")
    instrumented_df, rows_read = with_read_counter(df)
    assert selection.exact_quantiles(instrumented_df, [0.25]) == {0: [1e9 + 4999.75]}
    assert rows_read.value <= 4 * 20_000
