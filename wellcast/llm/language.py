"""Language identification with a byte-level convolutional neural network.

Filters of several widths are convolved over a window of UTF-8 bytes and max-pooled, and a softmax layer
maps the result to language probabilities (Kim, 2014, with bytes instead of words). Each text is split
into fixed-length windows, whose predictions are averaged with their letter counts as weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    pmod,
    substring,
    xxhash64,
)

from wellcast.llm.corpus import unique_column_name, text_or_empty
from wellcast.operators.frames import collect_bounded, create_local_df

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_FILTER_WIDTHS = (2, 3, 4)
_STRIDE = 128
# Windows overlap just enough for every filter-width byte n-gram to fit entirely in one window.
_WINDOW_BYTES = _STRIDE + max(_FILTER_WIDTHS) - 1
# This byte never occurs in UTF-8. Its weights stay zero.
_PAD = 0xFF
_WINDOWS_PER_PASS = 16
_WINDOWS_PER_STEP = 64
_EXCERPT_CHARS = 1024
_MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageModel:
    """Byte-level CNN. ``banks[i][k, byte, f]`` is a byte's weight at offset ``k`` in filter ``f`` of the i-th width."""

    languages: Sequence[str]
    banks: Sequence[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the convolution output for each filter width, with shape (position, window, filter)."""
        by_position = np.ascontiguousarray(windows.T, np.intp)
        for bank in self.banks:
            feature_map = bank[0].take(by_position[:_STRIDE], axis=0)
            for offset in range(1, len(bank)):
                feature_map += bank[offset].take(
                    by_position[offset : offset + _STRIDE], axis=0
                )
            yield feature_map

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.einsum("wf,fl->wl", pooled, self.weights) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its weighted mean probability across windows."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            windows, text_offsets = _build_windows(
                map(_normalize_to_bytes, texts.filter(has_letter).to_pylist())
            )
            batch_starts = range(0, len(windows), _WINDOWS_PER_PASS)
            batch_probs = [
                self.probabilities(
                    _max_pool(self.responses(windows[i : i + _WINDOWS_PER_PASS]))
                )
                for i in batch_starts
            ]
            letter_counts = np.count_nonzero(
                (windows >= ord("a")) & (windows != _PAD), axis=1
            )
            votes = np.add.reduceat(
                np.concatenate(batch_probs) * letter_counts[:, None], text_offsets
            )
            predictions[has_letter] = np.array(self.languages, object)[
                votes.argmax(axis=1)
            ]
            scores[has_letter] = votes.max(axis=1) / votes.sum(axis=1)
        return predictions, scores


def train_language_model(
    labelled_df: DataFrame,
    sample_rows: int = 8000,
    n_filters: int = 32,
    steps_per_language: int = 100,
    seed: int = 42,
) -> LanguageModel:
    """Train the model on ``text`` and ``lang`` from at most ``sample_rows`` rows, split evenly across languages.

    Each sampled row contributes one excerpt at a pseudorandom offset. Rows are sampled by text hash, so the
    result is independent of row order and partitioning, and duplicates count once. Rows with a null language
    or no letters are ignored; if no rows remain, the model predicts ``und`` for every text.
    """
    sample = _sample_excerpts(labelled_df, sample_rows, seed)
    languages = sorted({lang for lang, _ in sample})
    rng = np.random.default_rng(seed)
    model = LanguageModel(
        languages,
        [
            rng.normal(0, 0.1, (width, 256, n_filters)).astype(np.float32)
            for width in _FILTER_WIDTHS
        ],
        rng.normal(0, 0.1, (n_filters * len(_FILTER_WIDTHS), len(languages))).astype(
            np.float32
        ),
        np.zeros(len(languages), np.float32),
    )
    for bank in model.banks:
        bank[:, _PAD] = 0
    excerpts = [
        [_normalize_to_bytes(text) for lang, text in sample if lang == language]
        for language in languages
    ]
    _optimize_with_adam(model, excerpts, steps_per_language * len(languages), rng)
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), using the full ``text`` as the only input.

    Text that is null or has no letters gets ``und`` and 0. Ties resolve to the language that sorts first.
    All rows are preserved, including duplicates. Existing columns with either name are overwritten.
    """

    @arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        predictions, scores = model.predict(texts)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(scores)], ["lang", "score"]
        )

    prediction_col = unique_column_name(docs, "prediction")
    predicted_df = docs.withColumn(prediction_col, predict(text_or_empty()))
    return predicted_df.withColumns(
        {
            "lang_pred": col(prediction_col)["lang"],
            "score": col(prediction_col)["score"],
        }
    ).drop(prediction_col)


def _sample_excerpts(
    labelled_df: DataFrame, sample_rows: int, seed: int
) -> list[tuple[str, str]]:
    text = col("text")
    valid_df = labelled_df.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    valid_df = valid_df.filter(col("lang").isNotNull() & text.rlike(_LETTER))
    counts = collect_bounded(
        valid_df.groupBy("lang").count(), _MAX_LANGUAGES, "languages"
    )
    counts_df = broadcast(
        create_local_df(labelled_df.sparkSession, counts, "lang string, n_rows long")
    )
    # Approximate each row's rank in a random ordering of the rows in its language.
    approx_rank = pmod(xxhash64(text, lit(seed)), 2**40) / 2**40 * col("n_rows")
    start = (
        pmod(F.hash(text), greatest(F.length(text) - _EXCERPT_CHARS + 1, lit(1))) + 1
    )
    sampled_df = (
        valid_df.join(counts_df, "lang")
        .select(
            approx_rank.alias("place"),
            "lang",
            substring(text, start, _EXCERPT_CHARS).alias("excerpt"),
        )
        .filter(col("place") < sample_rows / max(1, len(counts)))
        .distinct()
    )
    return [
        (row.lang, row.excerpt)
        for row in sampled_df.orderBy(*sampled_df.columns).take(sample_rows)
    ]


def _normalize_to_bytes(text: str) -> bytes:
    """Lowercase and encode the text, padding with spaces so the first and last words also have word boundaries."""
    return f" {text.lower()} ".encode()


def _build_windows(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows of all texts, one per row, and the row index of each text's first window."""
    overlap = _WINDOW_BYTES - _STRIDE
    pad = bytes([_PAD])
    padded = [
        text + pad * (overlap + -(len(text) + overlap) % _STRIDE) for text in texts
    ]
    window_counts = np.array([len(text) // _STRIDE for text in padded])
    buffer = np.frombuffer(b"".join([*padded, pad * overlap]), np.uint8)
    return (
        sliding_window_view(buffer, _WINDOW_BYTES)[::_STRIDE],
        np.cumsum(window_counts) - window_counts,
    )


def _max_pool(feature_maps: Iterable[np.ndarray]) -> np.ndarray:
    """Max-pool each filter over each window, then apply ReLU."""
    return np.maximum(
        np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
    )


def _optimize_with_adam(
    model: LanguageModel,
    excerpts: list[list[bytes]],
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Minimize cross-entropy with Adam, updating the model in place. The learning rate decays linearly to zero."""
    parameters = [*model.banks, model.weights, model.bias]
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        labels = rng.integers(len(excerpts), size=_WINDOWS_PER_STEP)
        windows = np.stack([_sample_window(excerpts[label], rng) for label in labels])
        learning_rate = (
            0.02 * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, m, v, gradient in zip(
            parameters,
            first_moments,
            second_moments,
            _compute_gradients(model, windows, labels),
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= learning_rate * m / (np.sqrt(v) + 1e-8)


def _sample_window(excerpts: Sequence[bytes], rng: np.random.Generator) -> np.ndarray:
    """Sample a training window. Most are padded, to resemble short texts and the final window of longer ones."""
    excerpt = excerpts[rng.integers(len(excerpts))]
    length = min(len(excerpt), _WINDOW_BYTES, int(2 ** rng.uniform(3, 8)))
    window = np.full(_WINDOW_BYTES, _PAD, np.uint8)
    window[:length] = np.frombuffer(
        excerpt, np.uint8, length, rng.integers(len(excerpt) - length + 1)
    )
    return window


def _compute_gradients(
    model: LanguageModel, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return mean cross-entropy gradients for banks, weights and bias. Pooling backpropagates only to the argmax."""
    feature_maps = list(model.responses(windows))
    pooled = _max_pool(feature_maps)
    rows = np.arange(len(labels))
    logit_grads = model.probabilities(pooled)
    logit_grads[rows, labels] -= 1
    logit_grads /= len(labels)
    pooled_grads = np.hsplit(
        logit_grads @ model.weights.T * (pooled > 0), len(model.banks)
    )
    bank_grads = [np.zeros_like(bank) for bank in model.banks]
    for bank_grad, feature_map, pooled_grad in zip(
        bank_grads, feature_maps, pooled_grads
    ):
        max_positions = feature_map.argmax(axis=0)
        for offset, offset_grad in enumerate(bank_grad):
            np.add.at(
                offset_grad,
                (
                    windows[rows[:, None], max_positions + offset],
                    np.arange(pooled_grad.shape[1]),
                ),
                pooled_grad,
            )
    return [*bank_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]
