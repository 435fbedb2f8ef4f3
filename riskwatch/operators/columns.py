"""Apply one large conversion expression to multiple columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_converted_columns(
    df: DataFrame, columns: Mapping[str, Column], convert: Callable[[Column], Column]
) -> DataFrame:
    """Add ``convert(column)`` under each name in ``columns``. All inputs must have the same type.

    Repeating a large expression per column makes whole-stage code generation emit a method over
    8,000 bytes, which the JVM does not JIT-compile. As a lambda over an array it appears only once.
    """
    converted = df.withColumn("_each", F.transform(F.array(*columns.values()), convert))
    return converted.withColumns(
        {name: F.expr(f"_each[{i}]") for i, name in enumerate(columns)}
    ).drop("_each")
