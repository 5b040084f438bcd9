"""Builders for synthetic test documents and embeddings."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from siftmill.operators.frames import create_local_df
from siftmill.plain_sql import SqlCatalog

# Column names the operators also use, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "doc_key row item size label start end spans document verdict place turn slot shard origin "
    "ids node block score rank count copy draw findings n_tokens class_id"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build documents from ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    padded = [[*row, None, None][:4] for row in rows]
    df = create_local_df(
        spark, padded, "doc_id bigint, text string, lang string, source string"
    )
    return with_conflicting_columns(
        df.withColumn("n_chars", length("text").cast("bigint"))
    )


def create_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id bigint, embedding array<float>")
    )


def words(
    seed: Hashable, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words. Sequences from different seeds share no shingles."""
    rng = random.Random(repr(seed))
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def generate_text(
    seed: Hashable, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(words(seed, num_words, alphabet))


def replace_words(text: str, *positions: int, tag: object = "") -> str:
    """Return ``text`` with the words at ``positions`` replaced by placeholders."""
    return " ".join(
        f"new{tag}x{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def shingles(text: str | None, size: int = 5) -> list[tuple[str, ...]]:
    tokens = (text or "").lower().split()
    return [tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))]


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def run_reference_sql(data_dir: str, name: str) -> list[tuple]:
    """Run the reference SQL statement ``name`` in DuckDB over the embeddings in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
    )
    return connection.execute(SqlCatalog().statement(name)).fetchall()
