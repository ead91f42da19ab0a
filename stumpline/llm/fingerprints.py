"""Document fingerprints by consistent weighted sampling, using only built-in Spark functions.

Based on Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching". For each sample,
a term of weight w draws r and c from Gamma(2, 1) and b uniformly, all from hashes of the term. With
t = floor(ln(w) / r + b), the term minimizing c / exp(r * (t - b + 1)) is selected, and the sample
is (term, t). The probability that two documents match on a sample equals their generalized Jaccard
similarity: the sum of the per-term minimum weights divided by the sum of the maximum weights.

Here r = -ln(u1 * u2), b = -ln(u2) / r and c = -ln(u3 * u4) for four uniforms. This b is uniform and
independent of r, and it simplifies the value being minimized to c * u1 * (u1 * u2) ** t.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    collect_list,
    explode,
    floor,
    get,
    inline,
    length,
    lit,
    log,
    lower,
    min_by,
    pmod,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stumpline.llm import columns

_DIGITS = 4
# The minimum value is exponentially distributed, with the document's total weight as its rate. It
# exceeds this multiple of its mean about twice per billion samples, so terms known to be above the
# threshold are pruned before computing any logarithms.
_PRUNING_THRESHOLD = 20.0


def _compute_term_frequencies(texts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each distinct word's hash (``term``), count (``weight``) and its text's ``total``."""
    words = regexp_extract_all(lower("text"), lit(r"\S+"), 0)
    hashes = sort_array(transform(words, lambda word: xxhash64(word)))
    # Give texts with no words a sentinel term so that they still get a fingerprint.
    hashes = when(F.col("text").rlike(r"\S"), hashes).otherwise(
        array(lit(0).cast("long"))
    )
    positions = sequence(lit(1), size("hashes"))
    run_ends = F.filter(
        positions, lambda n: ~get("hashes", n).eqNullSafe(get("hashes", n - 1))
    )

    def to_weighted_term(end: Column, index: Column) -> Column:
        weight = end - coalesce(get("ends", index - 1), lit(0))
        return struct(get("hashes", end - 1).alias("term"), weight.alias("weight"))

    texts = columns.with_columns_evaluated_once(texts, hashes=hashes)
    texts = columns.with_columns_evaluated_once(
        texts, ends=run_ends, total=size("hashes")
    )
    return texts.select(*key_cols, "total", inline(transform("ends", to_weighted_term)))


def _hash_to_uniforms(bits: Column) -> tuple[Column, Column]:
    """Derive two uniforms in the open interval (0, 1) from the halves of a 64-bit hash."""
    halves = shiftrightunsigned(bits, 32), bits.bitwiseAND(0xFFFFFFFF)
    return tuple((half + 0.5) * 2.0**-32 for half in halves)


def _select_candidate_terms(terms: DataFrame, samples: int) -> DataFrame:
    """Return candidate terms per ``sample``, with their ``step`` t and ``value`` to minimize."""
    bits = xxhash64("term", "sample")
    (u1, u2), (u3, u4) = _hash_to_uniforms(bits), _hash_to_uniforms(xxhash64(bits))
    weight = F.col("weight")
    is_first_step = weight * u1 < 1
    lower_bound = (1 - u3 * u4) * u1 * when(is_first_step, weight).otherwise(u2)
    step = when(is_first_step, 0).otherwise(floor(log(u2 / weight) / log(u1 * u2)))
    return (
        terms.withColumn("sample", explode(sequence(lit(0), lit(samples - 1))))
        .filter(lower_bound * F.col("total") <= _PRUNING_THRESHOLD * weight)
        .withColumn("step", step)
        .withColumn("value", -log(u3 * u4) * u1 * F.pow(u1 * u2, "step"))
    )


def weighted_fingerprints(
    documents: DataFrame, samples: int = 64, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keys`` columns and a ``fingerprint`` for each distinct (keys, text).

    Terms are lowercased, whitespace-delimited words, weighted by term frequency. A fingerprint has
    four hexadecimal digits per sample and depends only on the text. Null, empty and blank texts
    share the same fingerprint. Null keys are retained, duplicate rows count once, and other columns
    are dropped. Only each document's samples are shuffled, never its text or terms.
    """
    if samples < 1:
        raise ValueError("samples must be positive")
    aliases = {f"key_{i}": name for i, name in enumerate(keys)}
    key_cols = [*aliases, "text_hash"]
    texts = documents.select(*keys, columns.text_or_empty()).toDF(*aliases, "text")
    terms = _compute_term_frequencies(
        texts.withColumn("text_hash", xxhash64("text")), key_cols
    )

    modulus = 16**_DIGITS
    sample_hash = min_by(
        pmod(xxhash64("term", "step", "sample"), lit(modulus)), "value"
    )
    # Prefix each hash with its sample number for sorting, then strip the prefix after hex encoding.
    prefixed_hash = (F.col("sample").cast("long") + 1) * modulus + F.col("winner")
    sorted_hashes = sort_array(collect_list(prefixed_hash))
    digits = transform(
        sorted_hashes, lambda sample: F.right(F.hex(sample), lit(_DIGITS))
    )
    return (
        _select_candidate_terms(terms, samples)
        .groupBy(*key_cols, "sample")
        .agg(sample_hash.alias("winner"))
        .groupBy(*key_cols)
        .agg(lower(array_join(digits, "")).alias("fingerprint"))
        .select(
            *(F.col(alias).alias(name) for alias, name in aliases.items()),
            "fingerprint",
        )
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""
    samples = (regexp_extract_all(col, lit("." * _DIGITS), 0) for col in (left, right))
    matches = F.filter(
        zip_with(*samples, lambda a, b: a == b), lambda is_match: is_match
    )
    return array_size(matches) * _DIGITS / length(left)
