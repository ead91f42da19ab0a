"""Helpers for reading JSON values stored in Spark VARIANT columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    schema_of_variant,
    try_variant_get,
    variant_get,
    when,
)

# Enough decimal places to represent the smallest double.
_MAX_DECIMAL_PLACES = 340


def try_cast_variant(value: Column, ddl_type: str) -> Column:
    """Cast a variant to the given type, returning null for any part that cannot be cast."""
    return try_variant_get(value, "$", ddl_type)


def json_type_of(value: Column) -> Column:
    """Return 'object', 'array', 'string', 'boolean' or 'number'; null if null or missing."""
    # Check containers first, since inferring their schema requires traversing all their contents.
    scalar_type = schema_of_variant(value)
    return (
        when(try_cast_variant(value, "struct<>").isNotNull(), "object")
        .when(try_cast_variant(value, "array<struct<>>").isNotNull(), "array")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .when(scalar_type != "VOID", "number")
    )


def plain_decimal_sql(number_expr: str) -> str:
    """Build SQL that converts a numeric string to plain decimal if it uses scientific notation."""
    decimal_expr = f"format_number(double({number_expr}), '0.' || repeat('#', {_MAX_DECIMAL_PLACES}))"
    return f"if(contains(lower({number_expr}), 'e'), {decimal_expr}, {number_expr})"


def extract_text(column: str, path: str) -> Column:
    """Extract a variant path as text: strings unchanged, numbers as plain decimals, else null."""
    json_type = json_type_of(variant_get(column, path, "variant"))
    text_expr = f"variant_get({column}, '{path}', 'string')"
    return when(json_type == "string", expr(text_expr)).when(
        json_type == "number", expr(plain_decimal_sql(text_expr))
    )


def as_whole_number(value: Column) -> Column:
    """Return a JSON integer (no fraction or exponent) as a long; null for e.g. "4", 4.0 or true."""
    return when(schema_of_variant(value) == "BIGINT", try_cast_variant(value, "long"))
