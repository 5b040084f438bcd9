"""Load a byte-level BPE vocabulary from a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
from tokenizers import Regex, Tokenizer, normalizers

from siftmill.llm.arrays import run_offsets
from siftmill.llm.transducer import MergeList

# The split pattern used by the ByteLevel pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Vocabulary files map these bytes to the same code points, and all others to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_BMP_END = 0x10000
# There are no uppercase letters past the first limit, and no letters, numbers or whitespace past
# the second.
_CASED_PLANES_END = 0x20000
_SCRIPT_PLANES_END = 0x40000
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")
_CHAR_CLASS_PATTERN = r"\\p\{\w+\}|\\s"


@dataclass(frozen=True)
class PreTokenizer:
    """Splits text into pre-tokens, the segments within which BPE merges apply.

    Python's ``re`` is several times slower on character classes that extend beyond U+FFFF, so
    ``basic_pattern``, a BMP-only version of ``pattern``, is used for texts without such characters.
    """

    pattern: re.Pattern
    basic_pattern: re.Pattern
    special_pattern: re.Pattern
    word_pattern: re.Pattern
    normalizing: Sequence[Callable[[str], str]]

    def __call__(self, text: str) -> list[str]:
        """Split ``text`` into pre-tokens. Each special token becomes a single pre-token."""
        first, *rest = self.special_pattern.split(text)
        pre_tokens = self._ordinary(first)
        for special_token, segment in zip(rest[::2], rest[1::2], strict=True):
            pre_tokens += [special_token, *self._ordinary(segment)]
        return pre_tokens

    def _ordinary(self, text: str) -> list[str]:
        for step in self.normalizing:
            text = step(text)
        pattern = self.pattern if _NON_BMP_PATTERN.search(text) else self.basic_pattern
        return pattern.findall(text)

    def sections(self, text: str, size: int = 1 << 16) -> Iterator[str]:
        """Yield chunks of about ``size`` characters, split at word ends to keep pre-tokens intact."""
        start = 0
        while start < len(text):
            word_match = self.word_pattern.match(text, start + size)
            end = word_match.end() if word_match else len(text)
            yield text[start:end]
            start = end


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer data for encoding and decoding. Decoding joins ``spellings`` with ``separator``."""

    pre_tokenizer: PreTokenizer
    merges: MergeList
    special_ids: dict[str, int]
    spellings: list[bytes]
    separator: bytes


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read a ``tokenizer.json``, rejecting unsupported options that would silently alter tokens."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_tokenizer_spec(spec)
    model = spec["model"]
    ids = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}

    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE]
    byte_to_char = {byte: chr(byte) for byte in _PRINTABLE}
    byte_to_char |= {byte: chr(0x100 + i) for i, byte in enumerate(unprintable)}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = MergeList(
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
        byte_ids=[ids[byte_to_char[byte]] for byte in range(256)],
        last_byte_ids=[ids[byte_to_char[byte] + suffix] for byte in range(256)],
    )

    code_to_byte = {ord(char): byte for byte, char in byte_to_char.items()}
    id_to_bytes = [b""] * (max(chain(ids.values(), special_ids.values())) + 1)
    for token, token_id in (ids | special_ids).items():
        is_byte_level = spec["decoder"] is not None and token not in special_ids
        token_bytes = (
            token.translate(code_to_byte).encode("latin-1")
            if is_byte_level
            else token.encode()
        )
        id_to_bytes[token_id] = token_bytes

    pattern = _get_split_pattern(spec["pre_tokenizer"])
    special_regex = (
        "|".join(map(re.escape, sorted(special_ids, key=len, reverse=True))) or "(?!)"
    )
    pre_tokenizer = PreTokenizer(
        pattern=_compile_pattern(pattern, _SCRIPT_PLANES_END),
        basic_pattern=_compile_pattern(pattern, _BMP_END),
        special_pattern=re.compile(f"({special_regex})"),
        word_pattern=_compile_pattern(r"\s*\S+|\s+", _BMP_END),
        normalizing=_build_normalizer_steps(
            spec["normalizer"], drops_space=pattern != _BYTE_LEVEL_PATTERN
        ),
    )
    separator = b"" if spec["decoder"] else b" "
    return Vocabulary(pre_tokenizer, merges, special_ids, id_to_bytes, separator)


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
        raise ValueError(
            f"the model must be BPE without any of {', '.join(unsupported_options)}"
        )
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError("the decoder must be ByteLevel or absent")
    for token in spec["added_tokens"]:
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if any(map(token.get, unsupported_flags)) or token["content"].split() != [
            token["content"]
        ]:
            raise ValueError(
                f"added token {token['content']!r} must be one word, matched as it is"
            )


def _get_split_pattern(spec: dict | None) -> str:
    match spec:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return _BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if not _compile_pattern(pattern, _BMP_END).search(" \t\r\n"):
            return pattern
    raise ValueError(
        "text must be split by ByteLevel, or by a pattern that drops white space"
    )


def _build_normalizer_steps(
    spec: dict | None, drops_space: bool
) -> list[Callable[[str], str]]:
    """Build the normalization functions for a normalizer spec.

    The ``tokenizers`` normalizers do extra work to track offsets, so they are skipped if possible.
    """
    if spec is None:
        return []
    if spec["type"] == "Sequence":
        return [
            step
            for child in spec["normalizers"]
            for step in _build_normalizer_steps(child, drops_space)
        ]
    minimal_spec = {
        "normalizer": spec,
        "model": {"type": "BPE", "vocab": {}, "merges": []},
    }
    normalize = Tokenizer.from_str(json.dumps(minimal_spec)).normalizer.normalize_str
    match spec:
        case {"type": "NFC"}:
            return [
                lambda text: (
                    text if unicodedata.is_normalized("NFC", text) else normalize(text)
                )
            ]
        case {"type": "Lowercase"}:
            mismatch_pattern = _build_lowercase_mismatch_pattern()
            return [
                lambda text: (
                    normalize(text) if mismatch_pattern.search(text) else text.lower()
                )
            ]
        case {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        } if drops_space:
            return []
    return [normalize]


@cache
def _build_lowercase_mismatch_pattern() -> re.Pattern:
    """Build a regex matching characters that Python and ``tokenizers`` lowercase differently.

    These are final sigma and letters added in recent Unicode versions.
    """
    chars = _get_unicode_chars(_CASED_PLANES_END)[1:]
    lowered = normalizers.Lowercase().normalize_str("\0".join(chars)).split("\0")
    mismatches = [
        char
        for char, lower in zip(chars, lowered, strict=True)
        if char.lower() != lower
    ]
    bmp_chars = "".join(char for char in mismatches if ord(char) < _BMP_END)
    # Cover the non-BMP characters with a single range; ``re`` would otherwise test each in turn.
    non_bmp_range = (
        f"{mismatches[len(bmp_chars)]}-{mismatches[-1]}"
        if len(bmp_chars) < len(mismatches)
        else ""
    )
    return re.compile(f"[\N{GREEK CAPITAL LETTER SIGMA}{bmp_chars}{non_bmp_range}]")


def _get_unicode_chars(end: int) -> str:
    return "".join(map(chr, chain(range(0xD800), range(0xE000, end))))


def _compile_pattern(pattern: str, end: int) -> re.Pattern:
    """Compile ``pattern``, expanding Unicode classes to explicit code point ranges below ``end``."""

    def get_ranges(match: re.Match) -> str:
        return _get_char_class_ranges(match[0], end)

    def expand_class(match: re.Match) -> str:
        char_class = match[0] if match[0].startswith("[") else f"[{match[0]}]"
        return re.sub(_CHAR_CLASS_PATTERN, get_ranges, char_class)

    return re.compile(
        re.sub(
            rf"\[[^\]]+\]|{_CHAR_CLASS_PATTERN}",
            expand_class,
            pattern.replace(r"\S", r"[^\s]"),
        )
    )


@cache
def _get_char_class_ranges(name: str, end: int) -> str:
    """Return the code point ranges of a character class as defined by ``tokenizers``.

    Python's own definitions are based on a different Unicode version.
    """
    chars = normalizers.Replace(Regex(f"[^{name}]+"), "").normalize_str(
        _get_unicode_chars(end)
    )
    codes = np.frombuffer(chars.encode("utf-32-le"), "<u4")
    offsets = run_offsets(codes - np.arange(len(codes)))
    ranges = zip(codes[offsets[:-1]], codes[offsets[1:] - 1], strict=True)
    return "".join(rf"\U{low:08x}-\U{high:08x}" for low, high in ranges)
