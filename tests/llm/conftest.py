"""Sample table and vocabulary fixtures for the corpus operator tests."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from siftmill.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from siftmill.llm.vocabulary import Vocabulary, read_vocabulary


@pytest.fixture(scope="session")
def corpus_folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_folder) -> dict[int, dict]:
    """Return the sample documents keyed by ``doc_id``."""
    rows = pq.read_table(f"{corpus_folder}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {BYTE_VOCABULARY}",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session", params=[BYTE_VOCABULARY, WORD_VOCABULARY])
def tokenizers(request, tokenizer_dir) -> tuple[Vocabulary, Tokenizer]:
    """Load the same vocabulary file with this package and with the ``tokenizers`` library."""
    path = tokenizer_dir / request.param
    return read_vocabulary(path), Tokenizer.from_file(str(path))
