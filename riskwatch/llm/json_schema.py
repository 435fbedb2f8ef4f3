"""JSON Schema validation of variant values using built-in Spark expressions."""

import json
from collections.abc import Iterator, Mapping
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskwatch.llm.tables import evaluate_once

Schema = Mapping[str, Any] | bool

# Maps each JSON type to a pattern matching its Spark variant type names.
_VARIANT_TYPES = {
    "object": "^OBJECT",
    "array": "^ARRAY",
    "string": "^STRING",
    "number": "^(BIGINT|DECIMAL|DOUBLE)",
    "boolean": "^BOOLEAN",
    "null": "^VOID",
}
_KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "items"),
    *("properties", "required", "additionalProperties"),
    *("title", "description", "default", "examples"),
}


def parse_json_strict(text: Column) -> Column:
    """Parse JSON into a variant, returning null if it is malformed or has duplicate keys.

    Spark's parser ignores trailing content, so the text is parsed as the first element of an array
    that ends with its checksum. Depending on a session setting, Spark either rejects duplicate keys
    or keeps the last; the latter is detected by comparing key counts before and after parsing.
    """

    def count_keys(json_text: Column) -> Column:
        without_escapes = F.regexp_replace(json_text, r"\\.", "")
        return F.length(F.regexp_replace(without_escapes, '"[^"]*"|[^:"]+', ""))

    def unwrap_if_valid(items: Column) -> Column:
        value = F.get(items, 0)
        checksum_matches = F.get(items, 1).try_cast("string") == checksum
        return F.when(
            checksum_matches & (count_keys(F.to_json(value)) == count_keys(text)), value
        )

    checksum = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    )
    return evaluate_once(wrapped.try_cast("array<variant>"), unwrap_if_valid)


def matches_schema(value: Column, schema: Schema) -> Column:
    """Check a variant against the schema. Raises ``ValueError`` for unsupported keywords."""
    if isinstance(schema, bool):
        return F.lit(schema)
    if unknown := set(schema) - _KEYWORDS:
        raise ValueError(
            f"Unsupported JSON Schema keywords: {', '.join(sorted(unknown))}"
        )
    return reduce(and_, _schema_conditions(value, schema), F.lit(True))


def _schema_conditions(value: Column, schema: Mapping[str, Any]) -> Iterator[Column]:
    def check_if_type(json_type: str, condition: Column) -> Column:
        return F.when(_has_type(value, json_type), condition).otherwise(True)

    if "type" in schema:
        json_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield reduce(or_, [_has_type(value, json_type) for json_type in json_types])
    if "enum" in schema:
        allowed = [
            F.to_json(F.parse_json(F.lit(json.dumps(member))))
            for member in schema["enum"]
        ]
        yield F.to_json(value).isin(allowed)
    if "minimum" in schema:
        yield check_if_type("number", value.try_cast("double") >= schema["minimum"])
    if "maximum" in schema:
        yield check_if_type("number", value.try_cast("double") <= schema["maximum"])
    if "items" in schema:
        items = value.try_cast("array<variant>")
        yield check_if_type(
            "array", F.forall(items, lambda item: matches_schema(item, schema["items"]))
        )

    fields = value.try_cast("map<string, variant>")
    properties = schema.get("properties", {})
    for name in schema.get("required", ()):
        yield check_if_type("object", F.map_contains_key(fields, name))
    for name, subschema in properties.items():
        is_absent = ~F.map_contains_key(fields, name)
        yield check_if_type(
            "object", is_absent | matches_schema(fields[name], subschema)
        )
    if "additionalProperties" in schema:
        extra_values = F.map_values(
            F.map_filter(fields, lambda name, _: ~name.isin(list(properties)))
        )
        extra_schema = schema["additionalProperties"]
        yield check_if_type(
            "object",
            F.forall(extra_values, lambda item: matches_schema(item, extra_schema)),
        )


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return F.schema_of_variant(value).rlike(_VARIANT_TYPES[json_type])
