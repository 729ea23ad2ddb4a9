"""Quality filtering: drop documents that are statistical outliers for their language and source.

Fixed thresholds tuned for prose reject code and tables wholesale, and ordinary means are skewed by the outliers
they should detect. Robust estimates are therefore fitted for each language and source.
The implementation uses only DataFrame functions and shuffles only a few numbers per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from wellcast.llm.corpus import (
    WORD_PATTERN,
    broadcast_if_small,
    filter_by_keys,
    row_key,
    text_or_empty,
)
from wellcast.llm.robust_distance import (
    chi_square_quantile,
    fit_estimates,
    quantize,
    squared_distance,
    with_estimates,
)
from wellcast.sources.storage import checkpoint

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL = "[#*$%&|<>]"
_NON_LETTER = r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"
_WINDOW_WORDS = 3

# Feature expressions, each mapped to the smallest deviation considered significant.
_COORDINATES = {
    "ln(word_chars / n_words)": 0.07,
    "sqrt(n_symbols / n_words)": 0.05,
    "n_dup_lines / n_lines": 0.15,
    "n_repeat_words / n_words": 0.15,
    "n_non_letters / word_chars": 0.05,
    "n_capitals / word_chars": 0.05,
}


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    tail_share: float = 1e-4,
    min_cohort: int = 30,
) -> DataFrame:
    """Return one row per document with ``doc_id``, text counts, ``base_failed``, ``kept``, ``distance`` and ``key``.

    A document fails the base rules if it has fewer than ``min_words`` words (including null and empty text),
    or if more than ``max_repeat_percent`` of its words are in trigrams it repeats. Other documents are kept
    unless their Mahalanobis ``distance`` falls in the top ``tail_share`` expected for normally distributed data.

    Estimates are fitted on all documents that pass the base rules; duplicates count once and get the same result.
    A (language, source) cohort with fewer than ``min_cohort`` such documents falls back to the language cohort,
    then to the whole corpus. If that is also too small, the distance is null and the document is kept.
    A null language or source is treated as a regular grouping value. Other columns are ignored.
    """
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    features = array(*[quantize(expr(feature_expr)) for feature_expr in _COORDINATES])
    metrics_df = checkpoint(
        _compute_text_counts(docs)
        .withColumn(
            "base_failed", (col("n_words") < max(1, min_words)) | too_repetitive
        )
        .withColumn("point", when(~col("base_failed"), features))
    )
    distinct_df = (
        metrics_df.filter("NOT base_failed")
        .select("lang", "source", "key.content", "point")
        .distinct()
    )
    members_df = checkpoint(distinct_df).select(
        "lang", "source", "point", explode(_candidate_cohorts()).alias("cohort")
    )
    cohort_lookup_df = broadcast_if_small(_choose_cohorts(members_df, min_cohort), 256)
    estimates = fit_estimates(
        members_df.join(cohort_lookup_df.select("cohort"), "cohort", "semi"),
        list(_COORDINATES.values()),
    )

    enriched_df = with_estimates(
        metrics_df.withColumn("own", _candidate_cohorts()[0]).join(
            cohort_lookup_df, "own", "left"
        ),
        estimates,
    )
    max_distance = chi_square_quantile(1 - tail_share, len(_COORDINATES)) ** 0.5
    passes_quality = ~col("base_failed") & coalesce(
        col("distance") <= max_distance, lit(True)
    )
    return enriched_df.withColumn(
        "distance", sqrt(squared_distance(len(_COORDINATES)))
    ).select(
        "key.doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passes_quality.alias("kept"),
        "distance",
        "key",
    )


def drop_low_quality(docs: DataFrame, **settings: float) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality` with the given settings, preserving all columns."""
    rejected_keys_df = (
        evaluate_quality(docs, **settings).filter("NOT kept").select("key")
    )
    return filter_by_keys(docs, _document_key(), checkpoint(rejected_keys_df), "anti")


def _document_key() -> Column:
    return row_key("text", "lang", "source")


def _compute_text_counts(docs: DataFrame) -> DataFrame:
    """Compute the counts for each text. Intermediate arrays get their own columns so each is evaluated only once."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    group_columns = [col(name).cast("string") for name in ("lang", "source")]
    array_columns = {
        "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
        "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_non_letters": regexp_count(text, lit(_NON_LETTER)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    return (
        docs.select(
            _document_key().alias("key"), *group_columns, text_or_empty().alias("text")
        )
        .withColumns(array_columns)
        .withColumn("windows", _sorted_windows(words))
        .select(
            "key",
            "lang",
            "source",
            *[count.cast("long").alias(name) for name, count in counts.items()],
        )
    )


def _sorted_windows(words: Column) -> Column:
    """Return the 64-bit ``hash`` and ``start`` index of each word n-gram, sorted so duplicates are adjacent."""

    def hash_ngram(start: Column) -> Column:
        ngram_words = [get(words, start + offset) for offset in range(_WINDOW_WORDS)]
        return struct(xxhash64(*ngram_words).alias("hash"), start.alias("start"))

    starts = when(
        size(words) >= _WINDOW_WORDS, sequence(lit(0), size(words) - _WINDOW_WORDS)
    )
    return sort_array(
        transform(starts.otherwise(array().cast("array<int>")), hash_ngram)
    )


def _count_repeated_words(ngrams: Column) -> Column:
    def has_duplicate(ngram: Column, index: Column) -> Column:
        previous_hash, next_hash = (
            get(ngrams, index + step)["hash"] for step in (-1, 1)
        )
        return (ngram["hash"] == previous_hash) | (ngram["hash"] == next_hash)

    def get_word_positions(ngram: Column) -> Column:
        return array(*[ngram["start"] + offset for offset in range(_WINDOW_WORDS)])

    return size(
        array_distinct(
            flatten(transform(F.filter(ngrams, has_duplicate), get_word_positions))
        )
    )


def _candidate_cohorts() -> Column:
    """Return a row's cohorts, most specific first: (language, source), language, corpus."""
    lang = col("lang")
    source = col("source")
    wildcard = lit(None).cast("string")
    levels = enumerate([(lang, source), (lang, wildcard), (wildcard, wildcard)])
    return array(
        *[
            struct(lit(i).alias("breadth"), a.alias("lang"), b.alias("source"))
            for i, (a, b) in levels
        ]
    )


def _choose_cohorts(members_df: DataFrame, min_cohort: int) -> DataFrame:
    """Map each (language, source) pair (``own``) to its most specific ``cohort`` with at least ``min_cohort`` rows."""
    counts_df = members_df.groupBy(
        _candidate_cohorts()[0].alias("own"), "cohort"
    ).count()
    eligible_df = (
        counts_df.groupBy("cohort")
        .agg(F.sum("count").alias("n_rows"))
        .filter(col("n_rows") >= min_cohort)
    )
    return checkpoint(
        counts_df.join(eligible_df, "cohort", "semi")
        .groupBy("own")
        .agg(F.min("cohort").alias("cohort"))
    )
