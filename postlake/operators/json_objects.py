"""Strict parsing of JSON objects.

Spark's JSON parsers stop after the first value, so they accept ``{"a": 1} and more``. To reject such input, it is
wrapped in an envelope object whose last field is only reachable if the input is exactly one well-formed value. That
field holds a checksum of the input, so the input can't spoof it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.operators.relational import with_column_computed_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}

# JSON types other than number and null, keyed by a value's first character after :func:`prefix_json_strings`.
_JSON_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def _wrap_with_checksum(text: Column) -> Column:
    return F.concat(
        F.lit('{"values":['),
        text,
        F.lit('],"seal":'),
        F.xxhash64(text).cast("string"),
        F.lit("}"),
    )


def _unwrap_single_value(envelope: Column, text: Column) -> Column:
    is_valid = (envelope["seal"] == F.xxhash64(text)) & (
        F.array_size(envelope["values"]) == 1
    )
    return F.when(is_valid, F.get(envelope["values"], 0))


def parse_json_strict(
    text: Column, value_type: str, otherwise: Column | None = None
) -> Column:
    """Parse JSON as ``value_type``, returning ``otherwise`` on a syntax error or a type mismatch at any depth."""
    parsed = F.from_json(
        _wrap_with_checksum(text),
        f"values array<{value_type}>, seal bigint, flaw string",
        _STRICT_JSON_OPTIONS,
    )
    return _evaluate_once(
        parsed,
        lambda envelope: F.when(
            envelope["flaw"].isNull(), _unwrap_single_value(envelope, text)
        ).otherwise(otherwise),
    )


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object into a struct with schema ``fields_ddl``, returning null for any other input.

    Fields that are missing or can't be cast are null. The fast parser can't distinguish these cases from syntax
    errors, so the few records it rejects are reparsed as variants. Variant parsing rejects duplicate keys at any
    depth; those records get a separate syntax check and keep the fields that already match their declared type.
    """
    object_type = f"struct<{fields_ddl}>"
    envelope_type = f"struct<values: array<{object_type}>, seal: bigint>"
    variant = F.try_variant_get(
        F.try_parse_json(_wrap_with_checksum(text)), "$", envelope_type
    )
    is_object = parse_json_strict(text, "struct<any: string>").isNotNull()
    fallback = F.coalesce(
        _evaluate_once(variant, lambda envelope: _unwrap_single_value(envelope, text)),
        F.when(is_object, F.from_json(text, object_type)),
    )
    return parse_json_strict(text, object_type, otherwise=fallback)


def with_parsed_object(
    df: DataFrame, output_col: str, input_col: str, fields_ddl: str
) -> DataFrame:
    """Add ``output_col`` by parsing ``input_col`` with :func:`parse_json_object`."""
    return with_column_computed_once(
        df, output_col, parse_json_object(F.col(input_col), fields_ddl)
    )


def prefix_json_strings(text: Column) -> Column:
    """Prefix every JSON string with ``s``, so that ``"1"`` and ``1`` stay distinguishable when parsed as strings."""
    return F.regexp_replace(text, r'"((?:[^"\\]++|\\.)*+")', '"s$1')


def infer_field_types(text: Column) -> Column:
    """Return each top-level field's name (``member``) and JSON type (``kind``), or null for non-object input."""
    type_lookup = F.map_from_arrays(
        F.lit(list(_JSON_TYPE_BY_FIRST_CHAR)),
        F.lit(list(_JSON_TYPE_BY_FIRST_CHAR.values())),
    )

    def describe_field(entry: Column) -> Column:
        non_null_type = F.coalesce(
            F.try_element_at(type_lookup, F.left(entry["value"], F.lit(1))),
            F.lit("number"),
        )
        json_type = F.when(entry["value"].isNull(), "null").otherwise(non_null_type)
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("member"), json_type.alias("kind")
        )

    fields = _evaluate_once(
        prefix_json_strings(text),
        lambda prefixed: parse_json_strict(prefixed, "map<string, string>"),
    )
    return F.transform(F.map_entries(fields), describe_field)
