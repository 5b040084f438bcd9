"""Tests that the ``llm`` subpackage is isolated and need not be installed on executors."""

import subprocess
import sys
from pathlib import Path

from pyspark import cloudpickle

import siftmill
from siftmill.llm.bpe import Encoder
from siftmill.llm.secret_scan import SecretScanner
from siftmill.llm.texts import Words


def test_other_modules_do_not_import_llm_subpackage():
    root = Path(siftmill.__file__).parent
    other_files = [
        path for path in root.rglob("*.py") if root / "llm" not in path.parents
    ]
    assert [
        path
        for path in other_files
        if "siftmill.llm" in path.read_text(encoding="utf-8")
    ] == []


def test_pickled_task_runs_without_package_installed(tokenizers, tmp_path):
    vocabulary = tokenizers[0]
    scanner = SecretScanner()

    def task() -> tuple:
        text = "Some%20words here"
        return (
            list(Encoder(vocabulary).stream(text)),
            scanner.scan(text),
            Words([text]).bounds,
        )

    script = """
import pickle, sys
sys.modules["siftmill"] = None
print(pickle.load(sys.stdin.buffer)())"""
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=cloudpickle.dumps(task), cwd=tmp_path
    )
    assert stdout.decode().strip() == str(task())
