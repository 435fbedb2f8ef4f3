"""Label and one-hot encodings for categorical features, fitted on training data.

Category mappings are DataFrames rather than literals, so high-cardinality features such as free
text can still be encoded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch.functions.values import category
from riskwatch.operators.joins import prepare_lookup_table
from riskwatch.operators.ordering import with_rank
from riskwatch.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from riskwatch.session import create_small_dataframe

ENCODED_FEATURES = tuple(f"{name}_enc" for name in CATEGORICAL_FEATURES)


def _distinct_categories(df: DataFrame) -> DataFrame:
    return df.unpivot([], list(CATEGORICAL_FEATURES), "feature", "category").distinct()


def _join_encoding(
    df: DataFrame, lookup: DataFrame, code_col: str, null_is_class: bool
) -> DataFrame:
    """Add ``FEATURE_enc`` from the lookup's ``code_col``, or null for unmatched categories."""
    lookup = prepare_lookup_table(lookup.select("feature", "category", code_col))
    for name, encoded_col in zip(CATEGORICAL_FEATURES, ENCODED_FEATURES, strict=True):
        feature_lookup = lookup.filter(F.col("feature") == name).select(
            F.col("category").alias("_category"), F.col(code_col).alias(encoded_col)
        )
        join_key = category(name) if null_is_class else F.col(name)
        df = df.join(feature_lookup, join_key == F.col("_category"), "left").drop(
            "_category"
        )
    return df


def fit_label_encoding(train_df: DataFrame) -> DataFrame:
    """Assign each feature's categories, including null, a 0-based ``code`` in sorted order."""
    filled = train_df.select(
        *[category(name).alias(name) for name in CATEGORICAL_FEATURES]
    )
    classes = with_rank(_distinct_categories(filled), ["category"], "code", ["feature"])
    return classes.select(
        "feature", "category", (F.col("code") - 1).cast("int").alias("code")
    )


def apply_label_encoding(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``FEATURE_enc`` for each categorical feature. Unseen categories get code 0."""
    return _join_encoding(df, classes, "code", null_is_class=True).fillna(
        0, list(ENCODED_FEATURES)
    )


def fit_vector_layout(train_df: DataFrame) -> DataFrame:
    """Assign a vector ``position`` to each numeric feature, then to each training category."""
    feature_index = F.array_position(
        F.lit(list(CATEGORICAL_FEATURES)), F.col("feature")
    )
    categories = with_rank(
        _distinct_categories(train_df).dropna(), [feature_index, "category"], "place"
    )
    one_hot = categories.select(
        (F.col("place") + len(NUMERIC_FEATURES) - 1).cast("int"), "feature", "category"
    )
    numeric = create_small_dataframe(
        train_df.sparkSession,
        ({"position": i, "feature": name} for i, name in enumerate(NUMERIC_FEATURES)),
        {"position": "int", "feature": "string", "category": "string"},
    )
    return numeric.union(one_hot).withColumn("input_name", model_input_name())


def model_input_name() -> Column:
    """Build the model input name from the ``feature`` and ``category`` columns."""
    numeric_name = F.concat(F.lit("num__"), "feature")
    return F.coalesce(
        F.concat(F.lit("cat__"), "feature", F.lit("_"), "category"), numeric_name
    )


def with_feature_vectors(df: DataFrame, layout: DataFrame) -> DataFrame:
    """Add the sparse input vector: ``numeric_values``, ``hot_positions`` and ``width``.

    Null and unseen categories are encoded as all zeros.
    """
    vector_cols = {
        "numeric_values": F.array(*NUMERIC_FEATURES).cast("array<double>"),
        "hot_positions": F.array_compact(F.array(*ENCODED_FEATURES)),
        "width": layout.agg(F.count("*").cast("int")).scalar(),
    }
    encoded = _join_encoding(df, layout, "position", null_is_class=False)
    return encoded.withColumns(vector_cols).drop(*ENCODED_FEATURES)
