"""Schema inspection and validation of staged files before they are loaded."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    format_string,
    lit,
    map_entries,
    map_keys,
    size,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from stumpline.algorithms.joins import join_grouped
from stumpline.functions.variants import json_type_of, try_cast_variant
from stumpline.schema import DOCUMENT_SCHEMA
from stumpline.sources.storage import store

OK = "ok"


def infer_schema(variant_documents: DataFrame) -> DataFrame:
    """Infer the type, nullability and non-null count of each top-level document key.

    The type is 'variant' if the values have mixed types or are all null.
    """
    # An extra null entry per document provides the document count, so files are parsed only once.
    field_types = map_entries(
        transform_values("fields", lambda _, value: json_type_of(value))
    )
    entries = concat(field_types, array(lit(None)))
    counts = store(
        variant_documents.select(explode(entries).alias("entry"))
        .groupBy(
            col("entry.key").alias("column_name"), col("entry.value").alias("kind")
        )
        .count(),
        "column-kinds",
    )
    document_count = counts.filter(col("column_name").isNull()).first()

    types_seen = collect_set("kind")
    n_non_null = F.sum(when(col("kind").isNotNull(), col("count")).otherwise(0))
    return (
        counts.dropna(subset="column_name")
        .groupBy("column_name")
        .agg(
            when(size(types_seen) == 1, types_seen[0])
            .otherwise("variant")
            .alias("type"),
            (n_non_null < (document_count["count"] if document_count else 0)).alias(
                "nullable"
            ),
            n_non_null.alias("n_documents"),
        )
    )


def _get_struct_type(data_type: DataType) -> StructType | None:
    """Return the struct type of a struct or an array of structs, or None for any other type."""
    element_type = (
        data_type.elementType if isinstance(data_type, ArrayType) else data_type
    )
    return element_type if isinstance(element_type, StructType) else None


def _iter_struct_paths(schema: StructType) -> Iterator[list[StructField]]:
    """Yield the field path to every nested struct in the schema."""
    for field in schema:
        if nested_schema := _get_struct_type(field.dataType):
            yield [field]
            yield from ([field, *path] for path in _iter_struct_paths(nested_schema))


def _keys_at_path(path: list[StructField]) -> Column:
    """Return the keys of all objects at the given path in a document.

    The cast projects only this path and discards the values, which avoids copying large data.
    """
    cast_type = "map<string, struct<>>"
    for depth, field in reversed(list(enumerate(path))):
        cast_type = (
            f"array<{cast_type}>"
            if isinstance(field.dataType, ArrayType)
            else cast_type
        )
        cast_type = f"struct<`{field.name}`: {cast_type}>" if depth else cast_type

    objects = array(try_cast_variant(col("fields")[path[0].name], cast_type))
    for depth, field in enumerate(path):
        objects = objects[field.name] if depth else objects
        if isinstance(field.dataType, ArrayType):
            objects = flatten(array_compact(objects))
    return flatten(transform(array_compact(objects), map_keys))


def _undeclared_key_paths(keys: Column, path: list[StructField]) -> Column:
    """Return the dotted paths of the keys that the schema does not declare at ``path``."""
    schema = _get_struct_type(path[-1].dataType) if path else DOCUMENT_SCHEMA
    prefix = lit("".join(f"{field.name}." for field in path))
    undeclared_keys = F.filter(keys, lambda key: ~key.isin(schema.names))
    return transform(undeclared_keys, lambda key: concat(prefix, key))


def schema_drift(variant_documents: DataFrame) -> DataFrame:
    """The fields that documents carry but the declared schema would drop, by dotted path.

    ``n_values`` counts a field's occurrences, ``n_documents`` the documents that have it, and
    ``first_file`` names a file to look at. Whatever lies beneath such a field is not listed.
    """
    paths = concat(
        _undeclared_key_paths(map_keys("fields"), []),
        *(
            _undeclared_key_paths(_keys_at_path(path), path)
            for path in _iter_struct_paths(DOCUMENT_SCHEMA)
        ),
    )
    occurrences = variant_documents.select(
        "file_name", "document_no", explode(paths).alias("path")
    )
    per_document = occurrences.groupBy("path", "file_name", "document_no").count()
    drift = per_document.groupBy("path").agg(
        F.sum("count").alias("n_values"),
        count("*").alias("n_documents"),
        F.min("file_name").alias("first_file"),
    )
    return store(drift, "drift")


def file_verdicts(parsed_files: DataFrame) -> DataFrame:
    """Add a ``verdict`` to every file: 'unreadable', 'no_documents', 'duplicate_id' or 'ok'.

    ``detail`` describes the failure. An id is a duplicate if it has more than one document across
    all readable files, since their innings would be merged in every table.
    """
    duplicate_ids = (
        parsed_files.groupBy("id")
        .agg(F.sum("n_documents").alias("claims"))
        .filter(col("claims") > 1)
    )
    verdict = (
        when(col("problem").isNotNull(), "unreadable")
        .when(col("n_documents") == 0, "no_documents")
        .when(col("claims").isNotNull(), "duplicate_id")
        .otherwise(OK)
    )
    detail = (
        when(verdict == "unreadable", col("problem"))
        .when(verdict == "no_documents", "the file holds an empty list")
        .when(
            verdict == "duplicate_id",
            format_string("%d documents have this id", "claims"),
        )
    )
    files_with_counts = join_grouped(parsed_files, duplicate_ids, "id", "left")
    return files_with_counts.withColumns({"verdict": verdict, "detail": detail})
