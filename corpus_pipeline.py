"""Pipeline that turns raw documents into a tokenised training mix.

Each stage reads the previous stage's output and writes its own as Parquet to the cluster's shared storage.
This truncates the lineage between stages, so losing an executor only recomputes part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from wellcast.llm.byte_bpe import encode
from wellcast.llm.corpus import prepare_text_scan
from wellcast.llm.jaccard_join import drop_near_duplicates
from wellcast.llm.jobs import STANDARD_MIX, load_multilingual_vocabulary
from wellcast.llm.mixing import mix_documents
from wellcast.llm.quality import drop_low_quality
from wellcast.llm.secret_examples import generate_synthetic_findings
from wellcast.llm.secret_scan import redact_secrets, train_secret_model
from wellcast.sources.storage import new_shared_path, scratch_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null texts), too repetitive, or outliers within their group."""
    return drop_low_quality(prepare_text_scan(docs, "doc_id"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates at 80% Jaccard similarity of five-word shingles.

    Keeps one row per group, the one with the lowest id. Documents with no words are always kept.
    """
    return drop_near_duplicates(
        prepare_text_scan(docs, "doc_id"), shingle_words=5, min_percent=80
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` in the affected rows. All rows and other values are preserved."""
    packed_df = prepare_text_scan(docs, "doc_id").select(
        "text", "source", struct("*").alias("document")
    )
    redacted_df = redact_secrets(
        packed_df,
        train_secret_model(generate_synthetic_findings(spark)),
        path_column="source",
    )
    n_chars = when(col("n_secrets") > 0, length("text")).otherwise(
        col("document.n_chars")
    )
    updated_document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return redacted_df.select(updated_document.alias("document")).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard mix, emitting zero to two copies of each document. Those with no words are dropped."""
    return mix_documents(prepare_text_scan(docs, "doc_id"), **STANDARD_MIX)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` (empty for null text) and a digest of the decoded tokens for round-trip verification."""
    return encode(
        prepare_text_scan(docs, "doc_id"), load_multilingual_vocabulary(), proof=True
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents.parquet``. Only the final output is kept, by default in shared storage."""
    *intermediate_stages, (_, final_stage) = STAGES
    output_path = output_dir or new_shared_path(spark, "tokens")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with scratch_tables(spark, "stages") as materialise:
        for _, stage in intermediate_stages:
            docs = materialise(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)
