"""Licence detection by diagonal voting.

Each text's word n-grams are hashed and joined to an index of template n-gram positions. Each hit
votes for its *diagonal*: its position in the text minus its position in the template. A verbatim
copy puts all its votes on one diagonal, while insertions and deletions shift later votes to a
nearby one, so nearby diagonals are merged into a band. Bands with enough votes are verified by
aligning their words with the template.

Verification reads the texts a second time and joins them to the bands. Texts are shuffled only if
the bands table is too large to broadcast.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    translate,
    udf,
    xxhash64,
)

from stumpline.algorithms.joins import join_grouped
from stumpline.llm import columns
from stumpline.llm.license_templates import TEMPLATES, Template
from stumpline.sources.storage import store

# After lowercasing A-Z, a word is a run of digits, lowercase letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_MATCH_SCHEMA = (
    "first_word long, last_word long, template int, label string, score double"
)

_NGRAM_SIZE = 3
_BROADCAST_WORDS = 200_000


def _tokenize_template(template: Template) -> list[str]:
    return re.findall(_WORD_PATTERN, template.text.encode().lower().decode())


def _extract_ngrams(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Emit a hashed ``gram`` per width and ``position`` in ``words``, up to one past the end."""
    lookahead = [
        get("words", col("position") + offset) for offset in range(max(widths))
    ]
    # Nulls past the last word are hashed as empty strings, which never match a template word.
    hashes = [
        xxhash64(*(coalesce(word, lit("")) for word in lookahead[:k])) for k in widths
    ]
    ngrams = (
        struct(lit(k).alias("width"), h.alias("gram")) for k, h in zip(widths, hashes)
    )
    positions = df.withColumn("position", explode(sequence(lit(0), F.size("words"))))
    return positions.select("*", inline(array(*ngrams)))


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], widths: Sequence[int]
) -> DataFrame:
    """Index each template n-gram with its position (``place``) and candidate band thresholds."""
    template_data = {
        "template": pa.array(range(len(templates)), pa.int32()),
        "words": [_tokenize_template(template) for template in templates],
        "min_score": [float(template.min_score) for template in templates],
    }
    length, width = F.size("words"), col("width")
    max_edits = floor(length / col("min_score") - length)
    index = (
        _extract_ngrams(spark.createDataFrame(pa.table(template_data)), widths)
        .filter(
            (width == least(length, lit(_NGRAM_SIZE)))
            & (col("position") + width <= length)
        )
        .select(
            "gram",
            "template",
            col("position").alias("place"),
            length.alias("length"),
            max_edits.alias("drift"),
            # Each edit invalidates at most `width` n-grams.
            greatest(length - width + 1 - width * max_edits, ceil(length / 8)).alias(
                "quorum"
            ),
        )
    )
    return (
        broadcast(index)
        if sum(map(len, template_data["words"])) <= _BROADCAST_WORDS
        else index
    )


def _find_candidate_bands(hits: DataFrame) -> DataFrame:
    """Return the ``bands`` of nearby diagonals with at least ``quorum`` votes for each ``key``.

    Each band covers words ``start`` (inclusive) to ``stop`` (exclusive). The range is padded by
    ``drift`` words beyond the outermost diagonals, because insertions before the first hit or after
    the last one do not shift any votes.
    """
    group_cols = ["key", "template", "length", "drift", "quorum"]
    diagonals = hits.groupBy(
        *group_cols, (col("position") - col("place")).alias("diagonal")
    ).agg(collect_set("place").alias("places"))
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col("drift")
    start = greatest(F.min("diagonal") - col("drift"), lit(0)).alias("start")
    stop = (F.max("diagonal") + col("length") + col("drift")).alias("stop")
    return (
        diagonals.withColumn("band", count_if(is_new_band).over(diagonal_window))
        .groupBy(*group_cols, "band")
        .agg(flatten(collect_list("places")).alias("places"), start, stop)
        .filter(F.size(array_distinct("places")) >= col("quorum"))
        .groupBy("key")
        .agg(collect_list(struct("template", "start", "stop")).alias("bands"))
    )


def _prefix_lcs_lengths(span: Sequence[str], template: Sequence[str]) -> list[int]:
    """Return the longest common subsequence length between each span prefix and the template.

    Uses the bit-parallel algorithm of Crochemore, Iliopoulos, Pinzon and Reid.
    """
    masks: dict[str, int] = {}
    for position, word in enumerate(template):
        masks[word] = masks.get(word, 0) | 1 << position
    full_mask = unmatched = (1 << len(template)) - 1
    lengths = []
    for word in span:
        matched = unmatched & masks.get(word, 0)
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
        lengths.append(len(template) - unmatched.bit_count())
    return lengths


def _find_best_span(
    words: Sequence[str], template: Sequence[str], min_score: float
) -> tuple[int, int, float] | None:
    """Return the best span as (first word, last word, score), or None if below ``min_score``.

    The score is the number of aligned words divided by the length of the span or the template,
    whichever is longer. Ties go to the shortest span.
    """
    template_vocab = set(template)
    max_length = int(len(template) / min_score) + 1
    spans = (
        (first, first + size - 1, score)
        for first, word in enumerate(words)
        if word in template_vocab
        for size, lcs_length in enumerate(
            _prefix_lcs_lengths(words[first : first + max_length], template), 1
        )
        if (score := lcs_length / max(size, len(template))) >= min_score
    )
    return max(spans, key=lambda span: (span[2], span[0] - span[1]), default=None)


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Drop matches more than half covered by a higher-scoring match of the same template."""

    def suppresses(other: Column, match: Column) -> Column:
        overlap_start = greatest(other.first_word, match.first_word)
        overlap = least(other.last_word, match.last_word) - overlap_start + 1
        is_better = (other.template == match.template) & (other.score > match.score)
        return is_better & (2 * overlap > match.last_word - match.first_word + 1)

    def should_keep(match: Column) -> Column:
        return (match.score == 1) | ~exists(
            matches, lambda other: suppresses(other, match)
        )

    return F.filter(matches, should_keep)


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return doc_id, n_words and the licence ``matches``, sorted by position, for each row.

    Each match has zero-based first_word and last_word positions, a ``template`` index into
    ``templates``, a label, and a score from 0 to 1. A template with a min_score of 1 matches
    wherever its words appear consecutively. Matching ignores case and ASCII punctuation.

    Null or empty text has no words and no matches. Duplicate rows all get the same result,
    different texts with the same id are scanned separately, and other columns are dropped.
    """
    template_words = [_tokenize_template(template) for template in templates]
    if (
        not template_words
        or not all(template_words)
        or not all(0 < t.min_score <= 1 for t in templates)
    ):
        raise ValueError(
            "There must be templates, each with words and a min_score in (0, 1]"
        )
    widths = sorted({min(len(words), _NGRAM_SIZE) for words in template_words})

    @udf(_MATCH_SCHEMA, useArrow=True)
    def verify_candidate(template_idx: int, start: int, words: list) -> tuple | None:
        label, _, min_score = templates[template_idx]
        if not (
            best_span := _find_best_span(words, template_words[template_idx], min_score)
        ):
            return None
        first, last, score = best_span
        return start + first, start + last, template_idx, label, score

    lowercase_text = translate(
        columns.text_or_empty(), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    all_words = regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0)
    texts = documents.select(columns.document_id(), columns.text_or_empty())
    # Keep one sentinel n-gram past the last word with the hits. Its position is the word count.
    is_sentinel = (col("position") == F.size("words")) & (col("width") == widths[0])
    hits = store(
        _extract_ngrams(
            columns.with_columns_evaluated_once(
                texts, key=columns.document_key(), words=all_words
            ),
            widths,
        )
        .join(
            _build_template_index(documents.sparkSession, templates, widths),
            "gram",
            "left",
        )
        .filter(col("template").isNotNull() | is_sentinel)
        .drop("text", "words", "width", "gram"),
        "license-hits",
    )
    bands = store(
        _find_candidate_bands(hits.filter(col("template").isNotNull())), "license-bands"
    )
    candidates = columns.with_columns_evaluated_once(
        texts, key=columns.document_key()
    ).join(bands, "key")
    span = F.slice("words", col("start") + 1, col("stop") - col("start"))
    matches = (
        columns.with_columns_evaluated_once(candidates, words=all_words)
        .select("key", "words", inline("bands"))
        .select("key", "template", "start", span.alias("span"))
        .select("key", verify_candidate("template", "start", "span").alias("match"))
        .groupBy("key")
        .agg(sort_array(collect_set("match")).alias("matches"))
        .withColumn("matches", _suppress_overlapping_matches(col("matches")))
    )
    word_counts = hits.filter(col("template").isNull()).select(
        "key", "doc_id", "position"
    )
    return join_grouped(word_counts, matches, "key", "left").select(
        "doc_id",
        col("position").cast("long").alias("n_words"),
        coalesce("matches", array()).alias("matches"),
    )
