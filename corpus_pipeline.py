"""Convert raw documents to training token ids: filter, deduplicate, redact, mix and encode.

Each stage consumes the full output of the previous one. Its result is checkpointed as Parquet in
the shared folder, so losing an executor recomputes at most part of one stage. All stages but the
last preserve their input columns, regardless of name. Texts are never truncated, and an empty
input produces an empty output at every stage.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from siftmill.llm import bpe, language_id, mixing, near_duplicates, secret_scan
from siftmill.llm.queries import (
    MIX_CONFIG,
    WORD_VOCABULARY,
    load_named_vocabulary,
    read_documents,
)
from siftmill.llm.tables import checkpoint_and_release_shuffles
from siftmill.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labelled rows and drop texts that clearly match no language.

    Texts that are null, empty or contain no letters are dropped. The filter uses only the text,
    so rows with a null label or id can pass, and duplicate rows get the same result.
    """
    return language_id.filter_by_confidence(docs, language_id.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ``doc_id`` per group (nulls last).

    Identical rows count as duplicates, as do all texts that contain no words.
    """
    return near_duplicates.drop_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plaintext and encoded credentials with a placeholder and update ``n_chars``.

    No rows are dropped. Rows without secrets, including null and empty texts, are unchanged.
    """
    input_df = docs.select(struct("*").alias("document"), "text")
    redacted_doc = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        is_changed = col("text") != col("document.text")
        length = when(is_changed, F.length("text")).otherwise(col("document.n_chars"))
        redacted_doc = redacted_doc.withField("n_chars", length)
    return (
        secret_scan.redact_secrets(input_df)
        .select(redacted_doc.alias("document"))
        .select("document.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources to match their target weights; a row may be sampled zero or more times.

    Null is treated as its own source, duplicate rows count separately, and texts with no words
    are excluded.
    """
    return mixing.plan_mix(docs, MIX_CONFIG).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, BPE token ``ids`` and a SHA-256 digest of the decoded text.

    Duplicate rows are encoded separately. Null and empty texts produce no ids.
    """
    vocabulary = load_named_vocabulary(WORD_VOCABULARY)
    return bpe.round_trip(docs, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(text, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the :data:`STAGES` to ``documents.parquet`` in the folder ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = checkpoint_and_release_shuffles(apply_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
