"""Tests that encoding, decoding and token counts match the ``tokenizers`` library."""

import json
import random
from collections import Counter
from hashlib import sha256
from itertools import islice, product, repeat

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from siftmill.llm import queries
from siftmill.llm.bpe import Decoder, Encoder, decode_ids, encode_texts
from siftmill.llm.token_counts import count_tokens
from siftmill.llm.transducer import MergeList
from siftmill.llm.vocabulary import read_vocabulary
from siftmill.operators.frames import create_local_df
from tests.llm.building import documents, generate_text

# Synthetic texts covering tokenizer edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \n\n and\ttabs\r\n  ",
    "It's we'LL they've 'd''s 1234567 ²½",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "ΟΔΟΣ İstanbul é ́ Å ẞ 한국어 한 日本語のテキスト",
    "a\x1cb \x1f\x85\xa0᠎ 　 \x00 z",
    "👩‍👩‍👧 𝐛𝐨𝐥𝐝 𐐀 \U000323b0\U0001e6c0 \U0010ffff",
    "=" * 3000
    + "ab" * 2000
    + " " * 1500
    + generate_text("glued", 900).replace(" ", ""),
    generate_text("long", 40_000),
]
FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "'s", "the", "Σ", "́", "<|endoftext|>", "7"]
)


def encode_with_reference(reference: Tokenizer, text: str | None) -> list[int]:
    return reference.encode(text or "", add_special_tokens=False).ids


def encode_with_stream(encoder: Encoder, text: str) -> list[int]:
    return np.frombuffer(b"".join(encoder.stream(text)), np.int32).tolist()


@settings(deadline=None, database=None, max_examples=400)
@given(parts=st.lists(FRAGMENTS | st.text(max_size=6)), size=st.integers(1, 12))
def test_encoding_matches_reference_for_any_text_and_chunk_size(
    tokenizers, parts, size
):
    (vocabulary, reference), text = tokenizers, "".join(parts)
    assert encode_with_stream(Encoder(vocabulary), text) == encode_with_reference(
        reference, text
    )
    pre_tokenizer = vocabulary.pre_tokenizer
    assert [
        token
        for chunk in pre_tokenizer.sections(text, size)
        for token in pre_tokenizer(chunk)
    ] == pre_tokenizer(text)


def test_character_classification_matches_reference(tokenizers):
    vocabulary, reference = tokenizers
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 61),
    ]
    text = "".join(f"a{chr(code)}" + " " * (code % 8 == 0) for code in code_points)
    assert encode_with_stream(Encoder(vocabulary), text) == encode_with_reference(
        reference, text
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    ids=st.lists(st.integers(0, 300) | st.integers(0, 51_000)), size=st.integers(1, 5)
)
def test_decoding_matches_reference_for_any_ids_and_chunk_size(tokenizers, ids, size):
    vocabulary, reference = tokenizers
    chunks = [np.array(ids[i : i + size]) for i in range(0, len(ids), size)]
    expected = reference.decode(ids, skip_special_tokens=False)
    assert "".join(Decoder(vocabulary).stream(chunks)) == expected


def test_unbounded_word_is_encoded_incrementally(tokenizers):
    merges, consumed = tokenizers[0].merges, []
    infinite_stream = (
        consumed.append(chunk) or chunk for chunk in repeat(b"tokenization")
    )
    first_tokens = list(islice(merges.transduce(infinite_stream), 3))
    assert first_tokens == list(merges.transduce([b"tokenization" * 500]))[:3]
    assert len(b"".join(consumed)) <= merges.window + len(b"tokenization")


def apply_bpe_merges(merges: list[tuple[int, int, int]], word: bytes) -> list[int]:
    tokens = list(word)
    for left, right, merged_id in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged_id]
    return tokens


def test_lookahead_covers_merge_chain_where_last_byte_determines_first_token():
    chain = [(byte - 1, byte, 256 + byte) for byte in range(30, 0, -1)]
    merges = MergeList(chain, range(256), range(256))
    assert merges.lookahead == 31
    for prefix_length, end in product(range(40), (30, 31)):
        word = b"x" * prefix_length + bytes(range(end)) * 4
        assert list(merges.transduce([word])) == apply_bpe_merges(chain, word)


def test_lookahead_is_sufficient_for_random_merge_lists():
    rng = random.Random(0)
    for _ in range(400):
        tokens, pairs = [0, 1, 2], {}
        for merged_id in range(256, 256 + rng.randint(1, 9)):
            if (
                pairs.setdefault((rng.choice(tokens), rng.choice(tokens)), merged_id)
                == merged_id
            ):
                tokens.append(merged_id)
        rules = [(*pair, merged_id) for pair, merged_id in pairs.items()]
        word = bytes(rng.choices(range(3), k=200))
        byte_stream = (word[i : i + 1] for i in range(len(word)))
        actual = MergeList(rules, range(256), range(256)).transduce(byte_stream)
        assert list(actual) == apply_bpe_merges(rules, word)


def test_rejects_unsupported_vocabularies(tokenizer_dir, tmp_path):
    with pytest.raises(ValueError, match="before it is made"):
        MergeList([(256, 1, 257), (0, 1, 256)], range(256), range(256))
    spec = json.loads(
        (tokenizer_dir / queries.BYTE_VOCABULARY).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(json.dumps(spec | {"pre_tokenizer": None}))
    with pytest.raises(ValueError, match="split by ByteLevel"):
        read_vocabulary(tmp_path / "other.json")


EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, EDGE_CASE_TEXTS[4]),
    (4, "same id"),
    (None, "no id"),
]


def test_encodes_and_decodes_edge_case_rows(spark, tokenizers):
    vocabulary, reference = tokenizers
    actual = decode_ids(
        encode_texts(documents(spark, EDGE_CASE_ROWS), vocabulary), vocabulary
    ).collect()
    encoded = [
        (doc_id, encode_with_reference(reference, text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert list(map(tuple, actual)) == [
        (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    if not vocabulary.separator:
        assert [row.text for row in actual] == [
            text or "" for _, text in EDGE_CASE_ROWS
        ]


def test_null_ids_decode_to_empty_string(spark, tokenizers):
    ids_df = create_local_df(
        spark, [(1, None), (2, [None, 0, -5])], "doc_id bigint, ids array<int>"
    )
    assert [row.text for row in decode_ids(ids_df, tokenizers[0]).collect()] == [
        "",
        "!",
    ]


@pytest.mark.parametrize("broadcast_entries", [0, 500])
def test_edge_case_token_counts_are_independent_of_broadcast_size(
    cluster_like, tokenizers, broadcast_entries
):
    vocabulary, reference = tokenizers
    result_df = count_tokens(
        documents(cluster_like, EDGE_CASE_ROWS), vocabulary, broadcast_entries
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (
            doc_id,
            len((text or "").encode()),
            len(encode_with_reference(reference, text)),
        )
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(spark, tokenizers):
    empty_df = documents(spark, [])
    vocabulary = tokenizers[0]
    assert decode_ids(encode_texts(empty_df, vocabulary), vocabulary).collect() == []
    assert count_tokens(empty_df, vocabulary).collect() == []


def test_sample_token_counts_match_reference(
    spark, corpus_folder, corpus, tokenizer_dir
):
    reference = Tokenizer.from_file(str(tokenizer_dir / queries.BYTE_VOCABULARY))
    expected = []
    for doc_id, row in corpus.items():
        count = len(encode_with_reference(reference, row["text"]))
        expected.append((doc_id, len(row["text"].encode()), count, count > 512))
    assert sorted(queries.token_counts(spark, corpus_folder).collect()) == sorted(
        expected
    )


def test_sample_round_trip_digests_match_reference(
    spark, corpus_folder, corpus, tokenizer_dir
):
    reference = Tokenizer.from_file(str(tokenizer_dir / queries.WORD_VOCABULARY))
    expected = []
    for doc_id, row in corpus.items():
        ids = encode_with_reference(reference, row["text"])
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts))
        )
    assert sorted(queries.token_round_trip(spark, corpus_folder).collect()) == sorted(
        expected
    )
