"""Split CSV text into lines and fields.

``from_csv`` silently repairs unclosed quotes and pads short lines. File validation must detect
exactly those errors, so the text is parsed with regular expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskwatch.functions.values import ColumnOrName, as_column

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'


def csv_lines(content: ColumnOrName) -> Column:
    """Split file content on LF or CRLF, keeping empty lines."""
    return F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n")


def csv_header(content: ColumnOrName) -> Column:
    """Return a file's first line without its byte-order mark."""
    return F.regexp_extract(content, r"\A\uFEFF?((?:[^\r\n]++|\r(?!\n))*+)", 1)


def csv_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted fields, stopping at the first unclosed quote."""

    def unquote(field: Column) -> Column:
        inner = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    line = as_column(line)
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD}),"))
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def has_closed_quotes(line: ColumnOrName) -> Column:
    """Return whether every quoted field in the line has a closing quote."""
    return as_column(line).rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def has_field_count(line: ColumnOrName, count: Column) -> Column:
    """Return whether the line has no unclosed quotes and exactly ``count`` fields (minimum 1)."""
    pattern = F.format_string(
        rf"\A{_FIELD}(?:,{_FIELD}){{%d}}+\z", F.greatest(count - 1, F.lit(0))
    )
    return F.regexp_like(line, pattern)
