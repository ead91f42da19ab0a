"""Parse staged files into match documents.

A file contains one JSON object or one array of objects. Each object is a match document whose id
is derived from the file name. If an object has duplicate keys, the last value is used.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    explode,
    forall,
    from_json,
    get,
    inline,
    lit,
    ltrim,
    posexplode,
    replace,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from stumpline.functions.variants import plain_decimal_sql, try_cast_variant
from stumpline.schema import DOCUMENT_SCHEMA
from stumpline.session import with_settings

# Marks text inserted by this module. It is random so that input files cannot forge it.
_SENTINEL = f"t{uuid4().hex}"

_JSON_WHITESPACE = " \t\r\n"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_TYPED_ENVELOPE_SCHEMA = (
    StructType()
    .add(_SENTINEL, ArrayType(ArrayType(DOCUMENT_SCHEMA)))
    .add("misfit", "string")
)
_VARIANT_ENVELOPE_SCHEMA = f"struct<{_SENTINEL}: array<array<map<string, variant>>>>"

_VARIANT_SETTINGS = {
    # Without this, a single duplicate key makes the entire file unparseable.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Shredding these deeply nested variants makes reads and writes several times slower.
    "spark.sql.variant.inferShreddingSchema": "false",
}

# Match a JSON number with a fraction or exponent, and the text between two such numbers.
_FRACTIONAL_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][-+]?\d++)?(?=\s*+[,\]}])"
)
_NON_FRACTIONAL_PATTERN = r'(?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+'
# Cheap prefilter to skip rewriting files without fractional numbers. May give false positives.
_FRACTIONAL_PREFILTER_PATTERN = r"\d[.eE][-+]?\d++\s*+[,\]}]"


def _trimmed_body() -> Column:
    return ltrim("body", lit(_JSON_WHITESPACE))


def _wrap_in_envelope(body: Column | str) -> Column:
    """Wrap the body in a JSON envelope containing its document array and an end marker.

    Spark's JSON parsers ignore anything after the first value. Inside the envelope, trailing text
    is detectable because it causes a parse error, adds an element or cuts off the marker.
    """
    is_array = _trimmed_body().startswith("[")
    prefix = f'{{"{_SENTINEL}":['
    suffix = f',[{{"meta":{{"created":"{_SENTINEL}"}}}}]]}}'
    return concat(
        when(is_array, prefix).otherwise(f"{prefix}["),
        body,
        when(is_array, suffix).otherwise(f"]{suffix}"),
    )


def _end_marker() -> Column:
    return get(get(col("envelope")[_SENTINEL], 1), 0)["meta"]


def _extract_documents(marker: Column) -> Column:
    """Return the envelope's documents, or null unless the body was one object or object array."""
    values = col("envelope")[_SENTINEL]
    documents = get(values, 0)
    is_single_value = (
        (marker == _SENTINEL)
        & (array_size(values) == 2)
        & ((array_size(documents) == 1) | _trimmed_body().startswith("["))
    )
    return when(
        is_single_value & forall(documents, lambda value: value.isNotNull()), documents
    )


def _evaluate_once(value: Column) -> Column:
    # Spark inlines a column's expression into every filter on it, unless it comes from a generator.
    return explode(array(value))


def match_id() -> Column:
    """Derive the match ``id`` column from the file name."""
    return replace("file_name", lit(".json")).alias("id")


def _quote_fractional_numbers() -> Column:
    """Rewrite fractional numbers in the body as sentinel-wrapped strings to preserve precision."""
    pattern = rf"\G({_NON_FRACTIONAL_PATTERN})({_FRACTIONAL_PATTERN})"
    parts = f"""split(regexp_replace(body, r'{pattern}', '$1"{_SENTINEL}$2{_SENTINEL}"'), '{_SENTINEL}')"""
    formatted_parts = f"transform({parts}, (part, n) -> if(n % 2 = 1, {plain_decimal_sql('part')}, part))"
    return array_join(F.expr(formatted_parts), _SENTINEL)


def _unquote_numbers_sql(expr: str) -> str:
    """Build SQL to unquote numbers in a string field, whether standalone or in embedded JSON."""
    return f"""regexp_replace({expr}, '"?{_SENTINEL}"?', '')"""


def _normalize_value_sql(
    expr: str, data_type: DataType, unquote: bool, depth: int = 0
) -> str:
    """Build SQL that recursively deduplicates map keys and optionally unquotes numbers.

    Nested values that need neither are left unchanged.
    """
    lambda_var = f"part{depth}"
    if isinstance(data_type, StringType) and unquote:
        return _unquote_numbers_sql(expr)
    if isinstance(data_type, ArrayType):
        element = _normalize_value_sql(
            lambda_var, data_type.elementType, unquote, depth + 1
        )
        return (
            expr
            if element == lambda_var
            else f"transform({expr}, {lambda_var} -> {element})"
        )
    if isinstance(data_type, MapType):
        keys = f"array_distinct(map_keys({expr}))"
        reverse_index = f"int(array_position(reverse(map_keys({expr})), {lambda_var}))"
        last_values = f"transform({keys}, {lambda_var} -> element_at(map_values({expr}), -{reverse_index}))"
        values = _normalize_value_sql(
            last_values, ArrayType(data_type.valueType), unquote, depth
        )
        return f"map_from_arrays({keys}, {values})"
    if isinstance(data_type, StructType):
        raw_fields = {field.name: f"{expr}.`{field.name}`" for field in data_type}
        fields = {
            f.name: _normalize_value_sql(raw_fields[f.name], f.dataType, unquote, depth)
            for f in data_type
        }
        struct_args = ", ".join(f"'{name}', {field}" for name, field in fields.items())
        return (
            expr
            if fields == raw_fields
            else f"if({expr} IS NULL, NULL, named_struct({struct_args}))"
        )
    return expr


def _parse_error_reason() -> Column:
    variant = try_parse_json(_wrap_in_envelope("body"))
    values = try_variant_get(variant, f"$.{_SENTINEL}[0]", "array<struct<>>")
    return (
        when(col("body").isNull() | (_trimmed_body() == ""), "the file is empty")
        .when(values.isNull(), "the file is cut off or is not JSON")
        .when(
            exists(values, lambda value: value.isNull()),
            "a document is not a JSON object",
        )
        .when(
            col("envelope.misfit").isNotNull(),
            "a value does not fit the declared schema",
        )
        .otherwise("text follows the JSON value")
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each (file_name, body) row using the document schema.

    Adds id, documents, n_documents and problem. A malformed file never fails the job: ``documents``
    is null, ``n_documents`` is 0 and ``problem`` gives the reason. Numeric fields reject numbers
    with a fraction or exponent. Numbers in string fields are converted without losing digits.
    """
    body = when(col("fractional"), _quote_fractional_numbers()).otherwise(col("body"))
    envelope = from_json(_wrap_in_envelope(body), _TYPED_ENVELOPE_SCHEMA, _STRICT_JSON)
    parsed = when(
        col("envelope.misfit").isNull(), _extract_documents(_end_marker()["created"])
    )
    normalized = (
        _normalize_value_sql("parsed", ArrayType(DOCUMENT_SCHEMA), unquote)
        for unquote in (True, False)
    )
    return (
        files_df.withColumn(
            "fractional",
            _evaluate_once(col("body").rlike(_FRACTIONAL_PREFILTER_PATTERN)),
        )
        .withColumn("envelope", _evaluate_once(envelope))
        .withColumn("parsed", _evaluate_once(parsed))
        .select(
            *files_df.drop("id").columns,
            match_id(),
            F.expr("if(fractional, {}, {})".format(*normalized)).alias("documents"),
            coalesce(array_size("parsed"), lit(0)).cast("long").alias("n_documents"),
            when(col("parsed").isNull(), _parse_error_reason()).alias("problem"),
        )
    )


def explode_documents(parsed_df: DataFrame) -> DataFrame:
    """Return one (id, info, innings, meta) row per document in the successfully parsed files."""
    return parsed_df.select("id", inline("documents")).select(
        "id", "info", "innings", "meta"
    )


def parse_variant_documents(files_df: DataFrame) -> DataFrame:
    """Parse files into one row per document without enforcing the document schema.

    Returns file_name, id, document_no and ``fields``, a map from top-level key to variant. The
    result is bound to an isolated session, so materialize it before joining other DataFrames.
    """
    envelope = try_cast_variant(
        try_parse_json(_wrap_in_envelope("body")), _VARIANT_ENVELOPE_SCHEMA
    )
    documents = _extract_documents(
        try_variant_get(_end_marker(), "$.created", "string")
    )
    return (
        with_settings(files_df, _VARIANT_SETTINGS)
        .withColumn("envelope", _evaluate_once(envelope))
        .select(
            "file_name",
            match_id(),
            posexplode(documents).alias("document_no", "fields"),
        )
    )
