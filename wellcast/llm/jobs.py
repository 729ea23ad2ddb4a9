"""Jobs that run the corpus operators on a directory containing ``documents.parquet`` and ``pages.parquet``."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, sha2

from wellcast.llm.byte_bpe import Vocabulary, decode, encode
from wellcast.llm.corpus import read_documents, read_pages, text_or_empty, word_count
from wellcast.llm.jaccard_join import link_near_duplicates
from wellcast.llm.language import identify_language, train_language_model
from wellcast.llm.main_text import extract_main_text
from wellcast.llm.mixing import plan_mix
from wellcast.llm.quality import evaluate_quality
from wellcast.llm.repeated_spans import remove_repeated_spans
from wellcast.llm.secret_examples import generate_synthetic_findings
from wellcast.llm.secret_scan import redact_secrets, train_secret_model
from wellcast.sources.storage import checkpoint

# Weights cycle through 5, 2, 1 over the sources in name order. The budget is 1.5 times the corpus size.
STANDARD_MIX = {"weights": (5, 2, 1), "budget_share": 1.5, "max_repeats": 2}


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual byte-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Vocabulary.from_file(
        Path(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training to measure accuracy."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_pages(spark, data_dir)).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether to keep it for training."""
    return evaluate_quality(read_documents(spark, data_dir)).drop("key")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token IDs and decoded bytes."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    return with_token_digests(
        encode(read_documents(spark, data_dir), vocabulary), vocabulary
    ).drop("token_ids")


def with_token_digests(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add SHA-256 digests of ``token_ids`` (as little-endian 32-bit integers) and of the decoded bytes."""

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in id_lists
            ],
            pa.string(),
        )

    ids = col("token_ids")
    return encoded_df.withColumns(
        {
            "ids_sha256": hash_token_ids(ids),
            "decoded_sha256": sha2(decode(ids, vocabulary), 256),
        }
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many copies and words each document contributes to the standard mix."""
    sizes_df = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count(text_or_empty()).alias("size")
    )
    plan_df = plan_mix(checkpoint(sizes_df), **STANDARD_MIX)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact credentials with a forest model trained on synthetic findings, using ``source`` as the file path."""
    model = train_secret_model(generate_synthetic_findings(spark))
    redacted_df = redact_secrets(
        read_documents(spark, data_dir), model, path_column="source"
    )
    return redacted_df.select("doc_id", "n_candidates", "n_secrets", "findings", "text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages from each document that already occur earlier in the corpus."""
    deduplicated_df = remove_repeated_spans(read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "removed_sentences", "removed_chars", "text"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 85% over four-word shingles."""
    linked_df = link_near_duplicates(
        read_documents(spark, data_dir), shingle_words=4, min_percent=85
    )
    return linked_df.select("doc_id", "n_shingles", "component_id", "n_links")
