"""Predefined queries over a directory containing ``documents`` and ``embeddings`` as Parquet."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from siftmill.llm import language_id, mixing, secret_scan, sharding
from siftmill.llm.bpe import round_trip
from siftmill.llm.exact_search import quantize, find_top_matches
from siftmill.llm.graph_search import find_nearest_neighbours
from siftmill.llm.near_duplicates import find_duplicate_clusters
from siftmill.llm.neighbour_graph import build_graph
from siftmill.llm.passages import deduplicate_passages
from siftmill.llm.tables import doc_id, text_or_empty
from siftmill.llm.token_counts import count_tokens
from siftmill.llm.vocabulary import Vocabulary, read_vocabulary

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 512
SHARDS = 8
MIX_CONFIG = mixing.MixConfig(mixing.cyclic_weights(5, 2, 1), volume=1.5, epochs=2)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def load_named_vocabulary(
    filename: str, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load a vocabulary file from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return read_vocabulary(Path(folder, filename))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove paragraphs and passages that already appear in an earlier document."""
    return deduplicate_passages(read_documents(spark, folder))


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    vocabulary = load_named_vocabulary(BYTE_VOCABULARY, tokenizer_dir)
    counts_df = count_tokens(read_documents(spark, folder), vocabulary)
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding, find the top 5 other embeddings by quantized inner product."""
    quantized_df = quantize(read_embeddings(spark, folder))
    return find_top_matches(quantized_df.filter("vec_id % 50 = 0"), quantized_df, k=5)


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = load_named_vocabulary(WORD_VOCABULARY, tokenizer_dir)
    return round_trip(read_documents(spark, folder), vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs_df = read_documents(spark, folder)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language_id.train(docs_df.filter(~is_held_out))
    prediction = language_id.predict(model).alias("verdict")
    scored_df = docs_df.select(doc_id(), is_held_out.alias("held_out"), prediction)
    return scored_df.selectExpr(
        "doc_id", "held_out", "verdict.lang AS lang_pred", "verdict.score"
    )


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot among 8 shards, and its shard after scaling to 9."""
    manifest_df = read_documents(spark, folder).select(
        doc_id(),
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    assigned_df = sharding.assign_slots(
        manifest_df, sharding.build_uniform_tree(SHARDS)
    )
    new_shard = sharding.locate(
        col("row.doc_id"), sharding.build_uniform_tree(SHARDS + 1)
    ).shard
    strategy = lit("key").alias("law")
    new_shard = new_shard.alias("grown_shard")
    return assigned_df.select(
        "row.*", strategy, "shard", "slot", new_shard, "region", "rack"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document word usage for a data mix 1.5 times the size of the corpus."""
    return mixing.plan_mix(read_documents(spark, folder), MIX_CONFIG).usage()


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext findings, plus all finding spans."""

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda f: concat_ws(":", f.kind, f.start, f.end))
        return array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        matches = F.filter("plain", lambda finding: finding.kind == kind)
        return size(matches).cast("bigint").alias(f"n_{kind}")

    findings_df = secret_scan.find_secrets(read_documents(spark, folder))
    plaintext_findings = F.filter(
        "findings", lambda finding: size(finding.encodings) == 0
    )
    return findings_df.withColumn("plain", plaintext_findings).select(
        "doc_id",
        *(count_findings(rule.kind) for rule in secret_scan.RULES),
        sha2(format_spans(col("plain")), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find 10 approximate nearest neighbours of every 50th embedding using graph search."""
    embeddings_df = read_embeddings(spark, folder)
    return find_nearest_neighbours(
        build_graph(embeddings_df), embeddings_df.filter("vec_id % 100 = 0"), k=10
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_duplicate_clusters(read_documents(spark, folder))
