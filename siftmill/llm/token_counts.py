"""Count tokens exactly without materializing token ids, encoding each distinct pre-token once.

A document's token count is the sum of frequency times token count over its distinct pre-tokens.
The underlying join is split by frequency: a bounded number of the most frequent pre-tokens are
broadcast and joined map-side. These account for most of the text and all of the skew, so only rare
pre-tokens are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, compress, repeat
from operator import mul, not_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from siftmill.llm.bpe import encode_pre_token
from siftmill.llm.tables import (
    doc_id,
    map_batches,
    checkpoint_and_release_shuffles,
    text_or_empty,
)
from siftmill.llm.texts import iter_chunks
from siftmill.llm.vocabulary import PreTokenizer, Vocabulary
from siftmill.operators.joins import lookup

# Each task flushes its partial counts once its counter reaches this many entries.
_MAX_COUNTER_ENTRIES = 1 << 19
_MAX_BROADCAST_PRE_TOKEN_BYTES = 64


def count_tokens(
    docs_df: DataFrame, vocabulary: Vocabulary, broadcast_entries: int = 1 << 19
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    ``broadcast_entries`` limits the broadcast size and does not affect the result. Null and empty
    texts count as 0, and long texts are never truncated. Rows are counted independently, including
    duplicates and rows with null ids. Empty input returns no rows; other columns are ignored.
    """
    texts_df = docs_df.select(doc_id(), text_or_empty())
    lookup_df = checkpoint_and_release_shuffles(
        _with_token_counts(
            _count_pre_tokens(texts_df, vocabulary.pre_tokenizer), vocabulary
        )
    )
    broadcast_counts = docs_df.sparkSession.sparkContext.broadcast(
        _collect_most_frequent(lookup_df, broadcast_entries)
    )
    partial_df = _count_broadcast_tokens(
        texts_df, vocabulary.pre_tokenizer, broadcast_counts
    )
    partial_df = checkpoint_and_release_shuffles(
        partial_df.withColumn("row", monotonically_increasing_id())
    )
    broadcast_counts.destroy()

    rare_df = partial_df.select("row", explode("rare").alias("pre_token", "frequency"))
    joined_df = lookup(
        rare_df, lookup_df.select("pre_token", "pieces"), ["pre_token"], stored=True
    )
    rare_counts_df = joined_df.groupBy("row").agg(
        expr("sum(frequency * pieces) AS rest")
    )
    totals_df = partial_df.drop("rare").join(rare_counts_df, "row", "left")
    return totals_df.selectExpr(
        "doc_id", "n_bytes", "counted + coalesce(rest, 0) AS n_tokens"
    )


def _iter_pre_tokens(pre_tokenizer: PreTokenizer, text: str) -> Iterator[str]:
    return chain.from_iterable(map(pre_tokenizer, pre_tokenizer.sections(text)))


def _count_pre_tokens(texts_df: DataFrame, pre_tokenizer: PreTokenizer) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus frequency in ``uses``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        frequencies: Counter[str] = Counter()
        for chunk in iter_chunks(batches):
            for text in chunk["text"].to_pylist():
                frequencies.update(_iter_pre_tokens(pre_tokenizer, text))
            if len(frequencies) >= _MAX_COUNTER_ENTRIES:
                yield [list(frequencies), list(frequencies.values())]
                frequencies.clear()
        yield [list(frequencies), list(frequencies.values())]

    partial_df = map_batches(
        texts_df.select("text"), count_partition, "pre_token string, uses bigint"
    )
    return partial_df.groupBy("pre_token").agg(F.sum("uses").alias("uses"))


def _with_token_counts(pre_tokens_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def get_token_count(pre_token: str) -> int:
        return sum(1 for _ in encode_pre_token(vocabulary, pre_token))

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [
                *batch.columns,
                list(map(get_token_count, batch["pre_token"].to_pylist())),
            ]

    return map_batches(
        pre_tokens_df, add_counts, "pre_token string, uses bigint, pieces bigint"
    )


def _collect_most_frequent(lookup_df: DataFrame, capacity: int) -> dict[str, int]:
    """Collect token counts for up to ``capacity`` of the most frequent short pre-tokens.

    The frequency cutoff is chosen from a log-scale histogram of ``uses``.
    """
    short_df = lookup_df.filter(
        octet_length("pre_token") <= _MAX_BROADCAST_PRE_TOKEN_BYTES
    )
    binned_df = short_df.withColumn("grade", floor(8 * log2("uses")))
    cutoff_bin = -1
    for bin_id, count in sorted(
        binned_df.groupBy("grade").count().collect(), reverse=True
    ):
        capacity -= count
        if capacity < 0:
            cutoff_bin = bin_id
            break
    frequent = (
        binned_df.filter(col("grade") > cutoff_bin)
        .select("pre_token", "pieces")
        .toArrow()
    )
    return dict(zip(*frequent.to_pydict().values(), strict=True))


def _count_broadcast_tokens(
    texts_df: DataFrame, pre_tokenizer: PreTokenizer, broadcast_counts: Broadcast
) -> DataFrame:
    """Compute a partial token count for each text using the broadcast lookup.

    ``counted`` is the total for broadcast pre-tokens; ``rare`` maps the rest to their frequencies.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        get_token_count = broadcast_counts.value.get
        for chunk in iter_chunks(batches):
            partial_counts, rare_frequencies = [], []
            for text in chunk["text"].to_pylist():
                frequencies = Counter(_iter_pre_tokens(pre_tokenizer, text))
                counts = list(map(get_token_count, frequencies, repeat(0)))
                partial_counts.append(sum(map(mul, counts, frequencies.values())))
                rare_frequencies.append(
                    list(compress(frequencies.items(), map(not_, counts)))
                )
            yield [
                chunk["doc_id"],
                pc.binary_length(chunk["text"]),
                partial_counts,
                rare_frequencies,
            ]

    schema = "doc_id bigint, n_bytes bigint, counted bigint, rare map<string, bigint>"
    return map_batches(texts_df, count_partition, schema)
