"""Streaming BPE encoding of text to token ids, and decoding back to text."""

from __future__ import annotations

import codecs
from array import array
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from siftmill.llm.arrays import lengths_to_offsets, to_list_array
from siftmill.llm.tables import doc_id, map_batches, text_or_empty
from siftmill.llm.texts import iter_chunks
from siftmill.llm.vocabulary import Vocabulary

_DECODED_SCHEMA = "doc_id bigint, ids array<int>, text string"
_ID_BYTES = 4
_DECODE_CHUNK_SIZE = 1 << 14
_MOST_REMEMBERED = 1 << 19
_LONGEST_REMEMBERED = 64


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each text, matching the ``tokenizers`` library.

    No special tokens are added, but a special token's string in a text is encoded as that token.
    Null and empty texts produce no ids, and long texts are not truncated. Rows are encoded
    independently, so null and duplicate ``doc_id`` values are preserved. Empty input produces no
    rows; other columns are ignored.
    """
    texts = docs.select(doc_id(), text_or_empty())
    return map_batches(
        texts, partial(_encode_batches, vocabulary), "doc_id bigint, ids array<int>"
    )


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    ids_df = encoded.select(doc_id(), col("ids").cast("array<int>"))
    return map_batches(
        ids_df,
        lambda batches: _decode_batches(vocabulary, (b.columns for b in batches)),
        _DECODED_SCHEMA,
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode_texts` and :func:`decode_ids` in one pass to get the text a model sees."""
    texts = docs.select(doc_id(), text_or_empty())
    return map_batches(
        texts,
        lambda batches: _decode_batches(
            vocabulary, _encode_batches(vocabulary, batches)
        ),
        _DECODED_SCHEMA,
    )


def _encode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    encoder = Encoder(vocabulary)
    for chunk in iter_chunks(batches):
        packed = [b"".join(encoder.stream(text)) for text in chunk["text"].to_pylist()]
        offsets = lengths_to_offsets([len(ids) // _ID_BYTES for ids in packed])
        yield [
            chunk["doc_id"],
            to_list_array(np.frombuffer(b"".join(packed), np.int32), offsets),
        ]


def _decode_batches(vocabulary: Vocabulary, encoded: Iterable[list]) -> Iterator[list]:
    decoder = Decoder(vocabulary)

    def decode_row(ids: np.ndarray) -> str:
        starts = range(0, len(ids), _DECODE_CHUNK_SIZE)
        return "".join(
            decoder.stream(ids[start : start + _DECODE_CHUNK_SIZE] for start in starts)
        )

    for doc_ids, id_lists in encoded:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        yield [doc_ids, id_lists, list(map(decode_row, np.split(ids, offsets[1:-1])))]


class Encoder:
    """Encodes pre-tokens with the BPE transducer and caches recent results."""

    def __init__(self, vocabulary: Vocabulary):
        self._split = vocabulary.pre_tokenizer
        self._packed = _PackedIdCache(vocabulary)

    def stream(self, text: str) -> Iterator[bytes]:
        """Yield the token ids of ``text`` as packed 32-bit integers, one section at a time."""
        for section in self._split.sections(text):
            yield b"".join(map(self._packed.__getitem__, self._split(section)))


class _PackedIdCache(dict):
    """Maps pre-tokens to packed ids on demand. Caches only short ones, and is cleared when full."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._vocabulary = vocabulary

    def __missing__(self, pre_token: str) -> bytes:
        packed = array("i", encode_pre_token(self._vocabulary, pre_token)).tobytes()
        if len(pre_token) <= _LONGEST_REMEMBERED:
            if len(self) >= _MOST_REMEMBERED:
                self.clear()
            self[pre_token] = packed
        return packed


def encode_pre_token(vocabulary: Vocabulary, pre_token: str) -> Iterable[int]:
    if pre_token in vocabulary.special_ids:
        return [vocabulary.special_ids[pre_token]]
    return vocabulary.merges.encode(pre_token.encode())


class Decoder:
    """Decodes token ids to text incrementally, buffering only an incomplete UTF-8 character."""

    def __init__(self, vocabulary: Vocabulary):
        self._spellings = np.array(vocabulary.spellings, dtype=object)
        self._separator = vocabulary.separator

    def stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the text decoded from ``chunks`` of ids. Invalid UTF-8 bytes become U+FFFD."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        prefix = b""
        for ids in chunks:
            valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
            if len(valid_ids):
                token_bytes = self._separator.join(self._spellings[valid_ids].tolist())
                yield utf8_decoder.decode(prefix + token_bytes)
                prefix = self._separator
        yield utf8_decoder.decode(b"", final=True)
