"""Tests for the corpus pipeline stages, run in sequence."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from siftmill.llm.queries import WORD_VOCABULARY
from siftmill.llm.tables import checkpoint_and_release_shuffles
from tests.llm.building import documents, replace_words, generate_text

NORTH, SOUTH = "abcdghij", "qrstuvwx"
CLEAN_ROWS = [
    (
        n,
        generate_text(n, 120, [NORTH, SOUTH][n % 2]),
        ["no", "so"][n % 2],
        ["a", "b", "c", None][n % 4],
    )
    for n in range(60)
]
LONG_TEXT = generate_text("long", 30_000, NORTH)
# Dummy password, not a real credential.
TEXT_WITH_SECRET = (
    f"{generate_text('leak', 80, NORTH)} password%3Dmade-up-for-a-test end"
)
EDGE_CASE_ROWS = [
    (100, None, "no", "a"),
    (101, "", None, None),
    (102, "12345 !!!", "so", "a"),
    (103, CLEAN_ROWS[0][1], "no", "b"),
    (104, replace_words(CLEAN_ROWS[1][1], 60), "so", "c"),
    (105, TEXT_WITH_SECRET, "no", "a"),
    (None, LONG_TEXT, None, "d"),
    CLEAN_ROWS[2],
]


@pytest.fixture(scope="module")
def outputs(spark) -> dict:
    """Run the pipeline on synthetic documents and return the input and each stage's output."""
    stage_outputs = {"input": documents(spark, CLEAN_ROWS + EDGE_CASE_ROWS)}
    docs = stage_outputs["input"]
    for name, apply_stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = checkpoint_and_release_shuffles(
            apply_stage(spark, docs, "unused")
        )
    return stage_outputs


def ids(df) -> Counter:
    return Counter(row.doc_id for row in df.collect())


def test_all_stages_except_last_preserve_schema(outputs):
    assert all(
        df.dtypes == outputs["input"].dtypes for df in list(outputs.values())[:-1]
    )


def test_language_id_drops_only_texts_with_no_detected_language(outputs):
    assert ids(outputs["input"]) - ids(outputs["language_id"]) == Counter(
        [100, 101, 102]
    )


def test_near_dedup_drops_only_later_duplicates(outputs):
    assert ids(outputs["language_id"]) - ids(outputs["near_dedup"]) == Counter(
        [2, 103, 104]
    )


def test_secret_scan_redacts_only_the_secret(outputs):
    assert ids(outputs["secret_scan"]) == ids(outputs["near_dedup"])
    (redacted,) = set(outputs["secret_scan"].collect()) - set(
        outputs["near_dedup"].collect()
    )
    assert redacted.text.endswith(" [REDACTED] end") and redacted.n_chars == len(
        redacted.text
    )


def test_source_mix_samples_small_sources_twice_and_large_source_once(outputs):
    counts = Counter(outputs["source_mix"].collect())
    assert counts == {
        row: 1 if row.source == "d" else 2 for row in outputs["secret_scan"].collect()
    }


def test_bpe_encoding_matches_reference_for_every_sampled_row(outputs, tokenizer_dir):
    reference = Tokenizer.from_file(str(tokenizer_dir / WORD_VOCABULARY))
    encoded = outputs["bpe_encoding"].collect()
    assert Counter((row.doc_id, tuple(row.ids)) for row in encoded) == Counter(
        (row.doc_id, tuple(reference.encode(row.text).ids))
        for row in outputs["source_mix"].collect()
    )


def test_empty_input_returns_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
    assert result.collect() == []
