"""Strict JSON object parsing that preserves each value's JSON type.

Spark can read any JSON value as a string, but then ``"40"`` and ``40`` are indistinguishable, and
reading it as a variant depends on a session setting. Every JSON string is therefore prefixed with
a marker before parsing, so a parsed value that starts with the marker was originally a string.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskwatch.functions.values import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}
_STRING_MARKER = "s"
_STRING_AFTER_QUOTE = r'"((?:[^"\\]++|\\.)*+"?)'


def json_object(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Parse the top-level ``keys`` into a struct; null unless the text is a single JSON object.

    A field is null if its key is missing or its value is null; read it with :func:`json_number` or
    :func:`json_string`. For duplicate keys, the last value is used.

    Spark's parser stops after the first value and would accept ``{...} trailing text``. To reject
    this, the text is wrapped in an array whose second element is a checksum of the text. The
    parser only reaches the checksum if the text is exactly one complete object.
    """
    checksum = F.xxhash64(text).cast("string")
    marked = F.regexp_replace(text, _STRING_AFTER_QUOTE, f'"{_STRING_MARKER}$1')
    envelope = F.concat(
        F.lit('{"items":['), marked, F.lit(',{"_end":"'), checksum, F.lit('"}]}')
    )

    def build_schema(prefix: str) -> str:
        return f"struct<{''.join(f'`{prefix}{key}`: string, ' for key in keys)}_end: string>"

    def extract_valid_object(document: Column) -> Column:
        items = document["items"]
        checksum_matches = F.get(items, 1)["_end"] == checksum
        return F.when(
            document["_corrupt"].isNull() & checksum_matches,
            F.get(items, 0).cast(build_schema("")),
        )

    # Binding the document to a lambda argument parses it once, however often it is referenced.
    parsed = F.from_json(
        envelope,
        f"items array<{build_schema(_STRING_MARKER)}>, _corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(F.transform(F.array(parsed), extract_valid_object), 0)


def json_number(value: Column) -> Column:
    """Cast a JSON number to double. Other JSON types never start like a number, so yield null."""
    return value.try_cast("double")


def json_string(value: Column) -> Column:
    """Return the decoded text if the value is a JSON string, otherwise null."""
    return F.when(
        value.startswith(_STRING_MARKER),
        F.substr(value, F.lit(len(_STRING_MARKER) + 1)),
    )
