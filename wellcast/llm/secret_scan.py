"""Credential detection and redaction, with a random forest to filter out false positives.

High-recall patterns generate candidates. Most are hashes, identifiers or long words, so a forest trained on
labelled findings scores each by its length, character transitions, dictionary coverage, path and neighbouring
words (Saha et al., 2020). Scanning and redaction run in a single pass over the texts, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, size, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from wellcast.llm.batches import flat_map_rows
from wellcast.llm.corpus import unique_column_name, text_or_empty
from wellcast.llm.secret_candidates import Candidate, FeatureExtractor, find_candidates
from wellcast.llm.secret_examples import COMMON_WORDS
from wellcast.llm.small_forest import SmallForest, train_forest

REDACTED = "[SECRET]"

_FINDING_TYPE = pa.struct(
    {"start": pa.int64(), "length": pa.int64(), "score": pa.float64()}
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "redacted": pa.string(),
        "n_candidates": pa.int64(),
        "findings": pa.list_(_FINDING_TYPE),
    }
)


@dataclass(frozen=True)
class SecretModel:
    features: FeatureExtractor
    forest: SmallForest

    def scores(self, candidates: Iterable[tuple[Candidate, str]]) -> np.ndarray:
        """Return the predicted credential probability for each (candidate, path) pair."""
        return self.forest.predict(
            np.array(
                [self.features.of(candidate, path) for candidate, path in candidates],
                float,
            )
        )


def train_secret_model(
    findings: DataFrame,
    sample_rows: int = 20_000,
    n_trees: int = 50,
    dictionary: Iterable[str] = COMMON_WORDS,
    seed: int = 42,
) -> SecretModel:
    """Fit the forest on at most ``sample_rows`` rows of :func:`list_candidates` output labelled with ``is_secret``.

    Sampling is hash-based, so it is independent of row order. Rows without a value or label are skipped,
    and a null context or path is treated as empty. Raises ``ValueError`` unless both classes are present.
    """
    text_columns = [
        text_or_empty(name).alias(name) for name in ("value", "before", "after", "path")
    ]
    valid_df = findings.select(*text_columns, col("is_secret").cast("boolean")).where(
        "value != '' AND is_secret IS NOT NULL"
    )
    sample_key = pmod(xxhash64(lit(seed), *valid_df.columns), 2**40) / 2**40
    sampled_df = valid_df.where(sample_key * valid_df.count() < sample_rows)
    sample = sampled_df.orderBy(sample_key, *valid_df.columns).take(sample_rows)
    labels = np.array([row.is_secret for row in sample], bool)
    if labels.all() or not labels.any():
        raise ValueError("the findings must hold both secrets and false alarms")
    extractor = FeatureExtractor(dictionary)
    features = [
        extractor.of(Candidate(row.value, row.before, row.after), row.path)
        for row in sample
    ]
    return SecretModel(
        extractor, train_forest(np.array(features, float), labels, n_trees, seed)
    )


def list_candidates(docs: DataFrame, path_column: str | None = None) -> DataFrame:
    """Return one row per candidate for manual labelling.

    The columns are ``doc_id``, ``path``, ``value``, ``before``, ``after`` and ``start``.
    """

    def iter_candidate_rows(
        doc_id: int | None, path: str, text: str
    ) -> Iterator[tuple]:
        return ((doc_id, path, *candidate) for candidate in find_candidates(text))

    texts_df = docs.select(
        col("doc_id").cast("long"),
        _path(path_column).alias("path"),
        text_or_empty().alias("text"),
    )
    return flat_map_rows(
        texts_df,
        iter_candidate_rows,
        "doc_id long, path string, value string, before string, after string, start long",
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each secret in ``text`` with ``[SECRET]``, and add ``n_candidates``, ``n_secrets`` and ``findings``.

    Candidates scoring at least ``min_score`` are secrets. A finding records its score and its span in the original
    text in code points, never its value. Null text stays null and has no candidates, and a null path is treated as
    empty. All rows are preserved, including duplicates; existing columns with the output names are overwritten.
    """

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            _scan(texts.to_pylist(), paths.to_pylist(), model, min_score),
            _SCAN_RESULT_TYPE,
        )

    temp_column = unique_column_name(docs, "scan")
    result = col(temp_column)
    output_columns = {
        "text": coalesce(result["redacted"], col("text")),
        "n_candidates": result["n_candidates"],
        "n_secrets": size(result["findings"]).cast("long"),
        "findings": result["findings"],
    }
    return (
        docs.withColumn(temp_column, scan(text_or_empty(), _path(path_column)))
        .withColumns(output_columns)
        .drop(temp_column)
    )


def _path(column: str | None) -> Column:
    return lit("") if column is None else text_or_empty(column)


def _scan(
    texts: Sequence[str], paths: Sequence[str], model: SecretModel, min_score: float
) -> Iterator[tuple]:
    """Yield the redacted text, candidate count and findings for each text.

    The redacted text is None if unchanged, which avoids serialising it back to the JVM.
    """
    candidates_per_text = [list(find_candidates(text)) for text in texts]
    scores = iter(
        model.scores(
            (candidate, path)
            for candidates, path in zip(candidates_per_text, paths)
            for candidate in candidates
        ).tolist()
    )
    for text, candidates in zip(texts, candidates_per_text):
        findings = [
            (candidate.start, len(candidate.value), score)
            for candidate, score in zip(candidates, scores)
            if score >= min_score
        ]
        boundaries = [
            0,
            *(
                offset
                for start, length, _ in findings
                for offset in (start, start + length)
            ),
            len(text),
        ]
        redacted = REDACTED.join(
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        )
        yield redacted if findings else None, len(candidates), findings
