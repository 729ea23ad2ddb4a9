"""Lempel-Ziv fingerprints, whose similarity behaves like a compression distance (Raff and Nicholas, 2017).

Text is parsed into LZ78 phrases, each of which extends an earlier phrase by one character.
Texts that compress well together share many phrases. The smallest phrase hashes form a bottom-k
sketch, which is used to estimate the Jaccard similarity of two phrase sets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_union,
    arrow_udf,
    element_at,
    least,
    lit,
    split,
    when,
)

SIGNATURE_SIZE = 128

_HASH_BYTES = 4


def extract_phrases(text: str) -> set[str]:
    """Return the LZ78 dictionary of ``text``. An incomplete trailing phrase is already in the dictionary."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def phrase_fingerprint(text: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest phrase hashes of the full text as dash-separated hex, in ascending order.

    Identical texts have identical fingerprints. Null or empty text has an empty fingerprint.
    """
    return phrase_fingerprints([text], size)[0]


def phrase_fingerprints(texts: Sequence[Column], size: int = SIGNATURE_SIZE) -> Column:
    """Return an array with the :func:`phrase_fingerprint` of each text. Duplicates within a batch are parsed once."""

    def compute_signature(text: str) -> str:
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, map(str.encode, extract_phrases(text))),
            np.uint32,
        )
        hashes.sort()
        distinct = np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        return distinct[:size].astype(">u4").tobytes().hex("-", _HASH_BYTES)

    @arrow_udf("array<string>")
    def fingerprints(rows: pa.Array) -> pa.Array:
        cached_signature = cache(compute_signature)
        return pa.array(
            [
                [cached_signature(text or "") for text in row]
                for row in rows.to_pylist()
            ],
            pa.list_(pa.string()),
        )

    return fingerprints(array(*[text.cast("string") for text in texts]))


def estimate_similarity(
    left: Column, right: Column, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from fingerprints built with the given ``size``.

    The result is exact if both have fewer than ``size`` phrases. Returns 1 for equal fingerprints (even empty
    ones), 0 if only one is empty, and null if either is null.
    """
    sketches = [split(fingerprint, "-") for fingerprint in (left, right)]
    # A full sketch has no information about hashes above its maximum, so compare only up to the smaller maximum.
    max_hashes = [
        when(F.size(hashes) >= size, element_at(hashes, -1)) for hashes in sketches
    ]
    cutoff = least(*max_hashes, lit("ff" * _HASH_BYTES))
    # Aggregate over a single-element array so the cutoff is evaluated once instead of once per hash.
    union_size = aggregate(
        array(cutoff),
        lit(0),
        lambda _, bound: F.size(F.filter(array_union(*sketches), lambda x: x <= bound)),
    )
    return when(left == right, 1.0).when(
        left != right, F.size(array_intersect(*sketches)) / union_size
    )
