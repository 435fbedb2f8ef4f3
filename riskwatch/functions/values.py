"""Column helpers for parsing and cleaning raw values. Invalid values become null."""

import math
from collections.abc import Mapping, Sequence
from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MISSING_CATEGORY = "MISSING"

_PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
_WHOLE_DECIMAL = r"\A-?[0-9]+(\.0+)?\z"
_DATE_TEXT = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PADDING = r"\p{IsWhite_Space}*+"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, as_column(number))


def clip(
    number: ColumnOrName, low: Column | float, high: Column | float | None
) -> Column:
    """Clip the number to the bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    number = as_column(number)
    return F.when(number < low, low).when(number > F.lit(high), high).otherwise(number)


def missing_to_null(name: str, data_type: str) -> Column:
    """Return the column, with NaN and infinity as null if ``data_type`` is floating point."""
    return finite_or_null(name) if data_type in ("double", "float") else F.col(name)


def plain_decimal(text: ColumnOrName) -> Column:
    """Parse digits with an optional minus sign and optional fractional part as a double."""
    text = as_column(text)
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def whole_number(text: ColumnOrName) -> Column:
    """Parse a whole number (``38`` or ``38.0``) as an int; null if invalid or out of range."""
    text = as_column(text)
    return F.when(
        text.rlike(_WHOLE_DECIMAL), F.substring_index(text, ".", 1).try_cast("int")
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string; null if malformed or not a valid calendar date."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_TEXT), text.try_cast("date"))


def _regex_alternation(words: Sequence[str]) -> str:
    return "|".join(rf"\Q{word}\E" for word in words)


def matches_ignore_case(text: ColumnOrName, *words: str) -> Column:
    """Return whether the untrimmed text equals any of ``words``, ignoring case; null for null."""
    return (
        as_column(text)
        .cast("string")
        .rlike(rf"(?i)\A(?:{_regex_alternation(words)})\z")
    )


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false`` as a boolean, ignoring case."""
    return F.when(matches_ignore_case(text, "true"), True).when(
        matches_ignore_case(text, "false"), False
    )


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z for ASCII comparisons, without loading ``lower``'s Unicode tables."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_category(text: ColumnOrName, categories: Sequence[str]) -> Column:
    """Map the text to its canonical category, ignoring case and surrounding whitespace."""
    text = as_column(text)
    pattern = rf"(?i)\A{_PADDING}({_regex_alternation(categories)}){_PADDING}\z"
    lookup = F.str_to_map(
        F.lit(",".join(f"{name.lower()}:{name}" for name in categories))
    )
    normalized = F.try_element_at(
        lookup, ascii_lower(F.regexp_extract(text, pattern, 1))
    )
    return F.when(text.isin(*categories), text).otherwise(normalized)


def category(value: ColumnOrName) -> Column:
    """Cast the value to a string category, mapping null to ``MISSING_CATEGORY``."""
    return F.coalesce(as_column(value).cast("string"), F.lit(MISSING_CATEGORY))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, in mapping order; empty if there are none.

    Concatenating and splitting a string keeps the conditions eligible for codegen, unlike
    filtering an array with a lambda.
    """
    joined = F.concat_ws(
        "|", *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return F.regexp_extract_all(joined, F.lit("[^|]+"), 0)


def empty_string_array() -> Column:
    """Return an empty ``array<string>`` column."""
    return F.array().cast("array<string>")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def total(count: ColumnOrName) -> Column:
    """Aggregate: sum the counts, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(count), F.lit(0))


def share_where(condition: Column) -> Column:
    """Aggregate: compute the fraction of all rows matching the condition; null for empty input."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def round_columns(*names: str) -> dict[str, Column]:
    """Round the named columns to the four decimals used in reports, for ``withColumns``."""
    return {name: F.round(name, 4) for name in names}


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def truncate_to_seconds(timestamp: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to seconds. ``date_trunc`` would use the session time zone."""
    return as_column(timestamp) - F.make_dt_interval(
        secs=F.extract(F.lit("second"), timestamp) % 1
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
