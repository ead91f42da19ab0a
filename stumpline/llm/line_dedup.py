"""Deduplicate runs of lines by winnowing over line hashes.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting".
The minimum line hash in each window of consecutive lines is a fingerprint, so two runs that match
for a full window are guaranteed to share one.

Positions are joined on fingerprint, and those with a shared fingerprint are extended to every full
window that contains them. Pairwise comparison would be quadratic for a frequent line, so each
extension is instead joined to its earliest occurrence. Later occurrences are duplicates, and
overlapping duplicates merge to cover the whole run.

Runs shorter than a window are winnowed with windows of their own length and go through the same
join. They can match by chance, so they count as duplicates only if they are long or frequent.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stumpline.algorithms.joins import join_grouped
from stumpline.llm import columns
from stumpline.sources.storage import Scratch, store

_TRIM_CHARS = " \t\r"


def _index_range(count: Column) -> Column:
    """Return an array of indices from 0 up to, but excluding, ``count``."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _hash_lines(documents: DataFrame) -> DataFrame:
    """Return the hash, line number and word count of the non-blank ``lines`` per ``document``."""

    def hash_line(line: Column, line_number: Column) -> Column:
        content = btrim(line, lit(_TRIM_CHARS))
        n_words = regexp_count(line, lit(f"[^{_TRIM_CHARS}]+"))
        fields = (
            xxhash64(content).alias("hash"),
            line_number.alias("number"),
            n_words.alias("words"),
        )
        return when(content != "", struct(*fields))

    lines = array_compact(transform(split("text", "\n"), hash_line))
    texts = documents.select(
        columns.document_sort_key().alias("document"), columns.text_or_empty()
    )
    return texts.select("document", lines.alias("lines"))


def _winnow_fingerprints(hashed_lines: DataFrame, window_size: int) -> DataFrame:
    """Return one row per window minimum, with the lines within a window of it in ``around``."""

    def find_min_hash_index(start: Column) -> Column:
        hashes = F.slice("lines", start + 1, window_size).getField("hash")
        return start + array_position(hashes, array_min(hashes)).cast("int") - 1

    def with_context(index: Column) -> Column:
        n_before = least(index, lit(window_size - 1))
        return struct(
            get("lines", index).getField("hash").alias("fingerprint"),
            F.slice("lines", index - n_before + 1, n_before + window_size).alias(
                "around"
            ),
        )

    min_indices = array_distinct(
        transform(_index_range(F.size("lines") - window_size + 1), find_min_hash_index)
    )
    return hashed_lines.select("document", inline(transform(min_indices, with_context)))


def _expand_shared_fingerprints(hashed_lines: DataFrame, window_size: int) -> DataFrame:
    """Expand shared fingerprints into runs of ``window_size`` lines. May emit duplicate rows."""
    fingerprints = _winnow_fingerprints(hashed_lines, window_size)
    shared_fingerprints = (
        fingerprints.groupBy("fingerprint").count().filter(col("count") > 1)
    )
    extension = F.slice("around", col("start") + 1, window_size)
    line_numbers = extension.getField("number")
    # Force a sort-merge join: Spark estimates size before the explode and would broadcast too much.
    return (
        join_grouped(
            fingerprints, shared_fingerprints.hint("merge"), "fingerprint", "left_semi"
        )
        .withColumn("start", explode(_index_range(F.size("around") - window_size + 1)))
        .select(
            columns.content_key(extension.getField("hash")).alias("extension"),
            struct("document", array_min(line_numbers).alias("line")).alias("position"),
            array_max(line_numbers).alias("last_line"),
            lit(window_size).alias("n_lines"),
            aggregate(extension, lit(0), lambda acc, line: acc + line.words).alias(
                "n_words"
            ),
        )
    )


def _find_repeated_lines(matches: DataFrame, min_count: int) -> DataFrame:
    """Return the sorted line numbers to drop (``removed``) for each document ``key``."""
    first_occurrences = (
        matches.groupBy("extension", "long")
        .agg(F.min("position").alias("earliest"), F.count("*").alias("count"))
        .filter(col("count") >= when(col("long"), 2).otherwise(min_count))
        .select("extension", "earliest")
    )
    return (
        join_grouped(matches, first_occurrences.hint("merge"), "extension")
        .filter(col("position") > col("earliest"))
        .withColumn("line", explode(sequence("position.line", "last_line")))
        .groupBy(col("position.document.key").alias("key"))
        .agg(sort_array(collect_set("line")).alias("removed"))
    )


def _collapse_to_ranges(numbers: Column) -> Column:
    """Collapse sorted numbers into maximal consecutive (first, last) ranges."""
    starts = array_except(numbers, transform(numbers, lambda number: number + 1))
    ends = array_except(numbers, transform(numbers, lambda number: number - 1))
    return arrays_zip(starts.alias("first"), ends.alias("last"))


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 3, min_words: int = 50, min_count: int = 7
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, and add n_lines, n_removed and removed_runs.

    A run is removed if the same lines also start earlier, in the same document or a preceding one
    in sort order, and it has at least ``min_lines`` lines, has at least ``min_words`` words, or
    occurs at least ``min_count`` times in the corpus. Runs are detected on the original input.
    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns,
    which also delimit words. Blank lines do not count towards or break a run, and are removed with
    any run that contains them. ``removed_runs`` lists zero-based (first, last) line numbers.

    All rows are returned. Text without duplicates is unchanged, including null, and null or empty
    text has no lines. Duplicate rows count once and all get the same result. Other columns are
    passed through.
    """
    if min(min_lines, min_words, min_count) < 1:
        raise ValueError("min_lines, min_words and min_count must be positive")
    is_long = (col("n_lines") >= min_lines) | (col("n_words") >= min_words)
    with Scratch(documents.sparkSession, "lines") as scratch:
        hashed_lines = scratch.store(_hash_lines(documents))
        matches_by_size = (
            _expand_shared_fingerprints(hashed_lines, size)
            for size in range(1, min_lines + 1)
        )
        matches = scratch.store(
            reduce(DataFrame.union, matches_by_size)
            .select("extension", "position", "last_line", is_long.alias("long"))
            .distinct()
        )
        repeated_lines = store(
            _find_repeated_lines(matches, min_count), "repeated-lines"
        )

    # Never broadcast repeated_lines, however small its files are: it grows with the corpus, and its
    # arrays take far more space in memory than on disk.
    df = columns.pack_input_columns(documents, columns.document_key().alias("key"))
    df = df.join(repeated_lines.hint("merge"), "key", "left")
    text = col("row.text").cast("string")
    df = columns.with_columns_evaluated_once(df, lines=split(text, "\n"))
    removed_indices = coalesce("removed", array().cast("array<int>"))
    retained_indices = array_except(_index_range(F.size("lines")), removed_indices)
    deduped_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    output_cols = {
        "text": when(col("removed").isNull(), text).otherwise(deduped_text),
        "n_lines": when(text != "", F.size("lines")).otherwise(0).cast("long"),
        "n_removed": F.size(removed_indices).cast("long"),
        "removed_runs": _collapse_to_ranges(removed_indices),
    }
    return columns.unpack_input_columns(df.withColumns(output_cols), *output_cols)
