"""An interpretable quality classifier that applies weighted rules to text statistics.

The fitted rules compile into a column expression, so scoring is one pass in the JVM, with no Python
worker and no shuffle. ``print(model)`` lists the rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    greatest,
    length,
    lit,
    regexp_replace,
    right,
    rtrim,
    size,
    split,
)

from stumpline.llm import columns, samples
from stumpline.llm.rule_ensemble import RuleEnsemble, fit_rules

THRESHOLD = 0.5


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / greatest(denominator, lit(1))


def _count_matching_chars(pattern: str) -> Column:
    return col("n_chars") - length(regexp_replace("text", pattern, ""))


def _with_statistics(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the statistics of ``text``, which are never null."""
    df = columns.with_columns_evaluated_once(
        df,
        n_chars=length("text"),
        words=array_remove(split("text", r"\s+"), ""),
        lines=array_remove(split("text", "\n"), ""),
    )
    n_chars = col("n_chars")
    n_words = size("words")
    n_lines = size("lines")
    punctuated_lines = F.filter(
        "lines", lambda line: right(rtrim(line), lit(1)).isin(*'.!?"')
    )
    statistics = {
        "characters": n_chars,
        "word_count": n_words,
        "line_count": n_lines,
        "characters_per_word": _safe_ratio(n_chars, n_words),
        "words_per_line": _safe_ratio(n_words, n_lines),
        "distinct_word_share": _safe_ratio(size(array_distinct("words")), n_words),
        "distinct_line_share": _safe_ratio(size(array_distinct("lines")), n_lines),
        "finished_line_share": _safe_ratio(size(punctuated_lines), n_lines),
        "capital_share": _safe_ratio(_count_matching_chars(r"\p{Lu}+"), n_chars),
        "digit_share": _safe_ratio(_count_matching_chars("[0-9]+"), n_chars),
        "symbol_share": _safe_ratio(
            _count_matching_chars(r"[#-&*+<->@\[-`{-~]+"), n_chars
        ),
        "stops_per_word": _safe_ratio(_count_matching_chars("[.!?]+"), n_words),
    }
    return columns.with_columns_evaluated_once(df, **statistics).select(
        *passthrough_cols, *statistics
    )


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> RuleEnsemble:
    """Fit a model to ``labels`` (doc_id, quality) on a sample of at most ``max_rows`` documents.

    Features come from the text only. Labels other than 0 and 1 are ignored, and rows are
    deduplicated. With no valid labels, every text scores 0.5 and is accepted.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1))
    sample_df = samples.labelled_sample(documents, valid_labels, "quality", max_rows)
    table = samples.sort_and_limit(
        _with_statistics(sample_df, "key", "label"), max_rows
    ).toArrow()
    statistics = {
        name: table[name].to_numpy().astype(float) for name in table.column_names
    }
    return fit_rules(statistics, statistics.pop("label"))


def _with_quality_score(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    statistics_df = _with_statistics(
        columns.pack_input_columns(documents, columns.text_or_empty()), "row"
    )
    return columns.with_columns_evaluated_once(statistics_df, score=model.probability())


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, else 0).

    Null text is scored as empty text, and identical texts get the same score. Duplicate rows are
    preserved, and other columns are passed through.
    """
    predicted = (col("score") >= THRESHOLD).cast("int")
    scored_df = _with_quality_score(documents, model).withColumn("predicted", predicted)
    return columns.unpack_input_columns(scored_df, "score", "predicted")


def filter_by_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return the rows for which ``score_quality`` predicts 1, unchanged."""
    return columns.unpack_input_columns(
        _with_quality_score(documents, model).filter(col("score") >= THRESHOLD)
    )
