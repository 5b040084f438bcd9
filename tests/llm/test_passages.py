"""Tests for paragraph and passage deduplication."""

from collections import Counter, defaultdict
from itertools import combinations, groupby

from siftmill.llm import queries
from siftmill.llm.passages import deduplicate_passages
from tests.llm.building import (
    documents,
    replace_words,
    generate_text,
    shingles,
    find_connected_components,
)


def deduplicate_by_brute_force(
    texts: dict[int, str], min_words: int = 50
) -> dict[int, list[str]]:
    """Return the words remaining in each document after brute-force deduplication."""
    removed = defaultdict(set)
    first_doc_by_hash = {}
    paragraphs = {}
    for doc_id, text in sorted(texts.items()):
        if len(text.split()) >= min_words:
            for start, window in enumerate(shingles(text, min_words)):
                if first_doc_by_hash.setdefault(hash(window), doc_id) != doc_id:
                    removed[doc_id].update(range(start, start + min_words))
        start = 0
        for line in text.split("\n"):
            if word_count := len(line.split()):
                paragraphs[doc_id, start, start + word_count] = set(shingles(line))
            start += word_count

    inverted_index = defaultdict(list)
    for span, shingle_set in paragraphs.items():
        for shingle in shingle_set:
            inverted_index[shingle].append(span)
    candidate_pairs = {
        pair for spans in inverted_index.values() for pair in combinations(spans, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 5 * len(paragraphs[a] & paragraphs[b])
        >= 4 * len(paragraphs[a] | paragraphs[b])
    ]
    for (doc_id, start, end), (first_id, _, _) in find_connected_components(
        paragraphs, edges
    ).items():
        if doc_id != first_id:
            removed[doc_id].update(range(start, end))
    for positions in removed.values():
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        ):
            if len(adjacent := [pos for _, pos in run]) < min_words:
                positions.difference_update(adjacent)
    return {
        doc_id: [
            word for pos, word in enumerate(text.split()) if pos not in removed[doc_id]
        ]
        for doc_id, text in texts.items()
    }


def assert_equals_brute_force(
    actual: list, texts: dict[int, str], min_words: int = 50
) -> None:
    assert {
        row.doc_id: row.text.split() for row in actual
    } == deduplicate_by_brute_force(texts, min_words)
    for row in actual:
        removed_texts = [
            texts[row.doc_id][span.start : span.end] for span in row.removed
        ]
        assert row.removed_words == len(" ".join(removed_texts).split())
        assert len(row.text) + sum(map(len, removed_texts)) == len(texts[row.doc_id])


def test_sample_deduplication_matches_brute_force(spark, corpus_folder, corpus):
    actual = queries.repeated_passages(spark, corpus_folder).collect()
    assert_equals_brute_force(
        actual, {doc_id: row["text"] for doc_id, row in corpus.items()}
    )
    assert 0 < sum(row.removed_words > 0 for row in actual) < len(actual) / 2


def test_removes_exact_and_near_duplicates_from_later_documents(
    cluster_like, monkeypatch
):
    monkeypatch.setattr("siftmill.llm.tables.BROADCAST_ROWS", 0)
    paragraph = generate_text("paragraph", 120)
    passage = generate_text("passage", 50)
    short = generate_text("short", 49)
    texts = [
        f"{generate_text(0, 10)}\n{paragraph}\n{generate_text(1, 70)} {passage} {generate_text(2, 70)} {short}",
        f"Ünïcode İ first\n{replace_words(paragraph, 40, 80)}\n{generate_text(3, 10)}",
        f"{replace_words(paragraph, 20, 40, 80, 100)}\n{generate_text(4, 60)}",
        f"{generate_text(5, 200)} {passage.upper().replace(' ', chr(10), 7)} {generate_text(6, 200)}",
        f"{generate_text(7, 30)} {short} {generate_text(8, 30)}",
        "\n".join([generate_text(9, 80)] * 3),
        *(
            f"{generate_text((n, 1), n)} {passage} {generate_text((n, 2), 40)}"
            for n in range(100)
        ),
    ]
    actual = deduplicate_passages(documents(cluster_like, enumerate(texts))).collect()
    assert_equals_brute_force(actual, dict(enumerate(texts)))
    assert [row.removed_words for row in sorted(actual)] == [
        0,
        120,
        120,
        50,
        0,
        0,
        *[50] * 100,
    ]


def test_removes_short_near_duplicates_when_adjacent_lines_reach_min_words(spark):
    # Synthetic data: lines of random words, and copies with a different last word.
    lines = [generate_text(("line", n), 25) for n in range(6)]
    copies = [
        replace_words(line, 24) if n % 2 else line for n, line in enumerate(lines)
    ]
    texts = [
        "\n".join(lines),
        "\n".join([generate_text("before", 8), *copies, generate_text("after", 8)]),
        "\n".join([lines[0], generate_text("between", 8), copies[1]]),
        "\n".join(replace_words(line, 0) for line in lines[2:4]),
        "\n".join([lines[4], lines[5].rpartition(" ")[0]]),
    ]
    actual = deduplicate_passages(documents(spark, enumerate(texts))).collect()
    assert_equals_brute_force(actual, dict(enumerate(texts)))
    assert [row.removed_words for row in sorted(actual)] == [0, 150, 0, 50, 0]


def test_edge_case_rows_match_documented_behaviour(spark):
    long_text = generate_text("long", 60_000)
    repeated_text = generate_text("own", 60)
    tail = " ".join(long_text.split()[-55:])
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"head {tail}"),
        (5, repeated_text),
        (5, repeated_text),
        (None, repeated_text),
    ]
    actual = deduplicate_passages(documents(spark, rows)).collect()
    assert Counter(
        (row.doc_id, row.removed_words, row.text) for row in actual
    ) == Counter(
        [(1, 0, None), (2, 0, ""), (3, 0, long_text), (4, 55, "head "), (None, 60, "")]
        + [(5, 0, repeated_text)] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_passages(documents(spark, [])).collect() == []
