"""Decoders for encodings that can hide a secret. Each maps decoded offsets back to the source.

Decoded bytes are stored as Latin-1 text, so the same patterns work on text and binary layers.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import sys
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

# Maps a span of decoded text to the corresponding span of the encoded source text.
SpanMapper = Callable[[int, int], tuple[int, int]]
DecodedText = tuple[str, SpanMapper]

_DECOMPRESS_CHUNK_BYTES = 256


@dataclass(frozen=True)
class Encoding:
    """A detectable encoding. ``decode`` takes the pattern, a text and an output size limit."""

    name: str
    pattern: re.Pattern
    decode: Callable[[re.Pattern, str, int], Iterator[DecodedText]]


def _decode_escaped_lines(
    replace: Callable[[str], str], pattern: re.Pattern, text: str, _limit: int
) -> Iterator[DecodedText]:
    """Yield each run of lines containing escapes, decoding each escape to at most one character."""
    escapes = pattern.finditer(text)
    escape = next(escapes, None)
    while escape:
        cursor = text.rfind("\n", 0, escape.start()) + 1
        parts = []
        outer = array("q", [cursor])
        inner = array("q", [0])
        while escape and text.count("\n", cursor, escape.start()) <= 1:
            parts.append(text[cursor : escape.start()] + replace(escape[0]))
            cursor = escape.end()
            outer.append(cursor)
            inner.append(inner[-1] + len(parts[-1]))
            escape = next(escapes, None)
        end = line_end if (line_end := text.find("\n", cursor)) >= 0 else len(text)
        yield "".join(parts) + text[cursor:end], partial(
            _map_unescaped_span, inner, outer
        )


def _map_unescaped_span(
    inner: Sequence[int], outer: Sequence[int], start: int, end: int
) -> tuple[int, int]:
    def to_source_offset(position: int) -> int:
        index = bisect_right(inner, position) - 1
        return outer[index] + position - inner[index]

    return to_source_offset(start), to_source_offset(end)


def _decode_percent_escape(escape: str) -> str:
    return chr(int(escape[1:], 16))


def _decode_unicode_escape(escape: str) -> str:
    if escape[0] in "\\&":
        digits = escape.strip("\\&#;{}uUxX")
        code_point = int(digits, 10 if escape[2].isdigit() and escape[0] == "&" else 16)
        return chr(code_point) if code_point <= sys.maxunicode else "\ufffd"
    if unicodedata.category(escape[0]) in ("Cc", "Cf"):
        return ""
    if len(escape) > 1:
        return escape.encode("latin-1").decode()
    return unicodedata.normalize("NFKC", escape)


def _scale_span(
    origin: int, characters: int, octets: int, start: int, end: int
) -> tuple[int, int]:
    """Map a byte span to source offsets from ``origin``, at ``characters`` per ``octets`` bytes."""
    return origin + start * characters // octets, origin - (-end * characters // octets)


def _decode_base64_runs(
    pattern: re.Pattern, text: str, _limit: int
) -> Iterator[DecodedText]:
    """Decode each run at all four alignments, since it may start with unrelated characters."""
    for run in pattern.finditer(text):
        lines = list(re.finditer(r"\S+", run[0]))
        encoded = "".join(line[0] for line in lines)
        outer, inner = [], [0]
        for line in lines:
            outer.append(run.start() + line.start())
            inner.append(inner[-1] + len(line[0]))
        for phase in range(4):
            aligned = encoded[phase : len(encoded) - ((len(encoded) - phase) % 4 == 1)]
            decoded = base64.b64decode(aligned + "==", altchars=b"-_").decode("latin-1")
            yield decoded, partial(_map_base64_span, phase, inner[:-1], outer)


def _map_base64_span(
    phase: int, inner: list[int], outer: list[int], start: int, end: int
) -> tuple[int, int]:
    return _map_unescaped_span(inner, outer, *_scale_span(phase, 4, 3, start, end))


def _decode_hex_runs(
    pattern: re.Pattern, text: str, _limit: int
) -> Iterator[DecodedText]:
    for run in pattern.finditer(text):
        for start in (run.start(), run.start() + 1):
            decoded = bytes.fromhex(text[start : run.end() - (run.end() - start) % 2])
            yield decoded.decode("latin-1"), partial(_scale_span, start, 2, 1)


def _decompress_streams(
    pattern: re.Pattern, text: str, limit: int
) -> Iterator[DecodedText]:
    """Decompress as much of each stream as possible. Any decoded span maps to the whole stream."""
    for header in pattern.finditer(text):
        if header[0].startswith("BZh"):
            decompressor = bz2.BZ2Decompressor()
        elif header[0].endswith("7zXZ"):
            decompressor = lzma.LZMADecompressor(memlimit=1 << 27)
        else:
            decompressor = zlib.decompressobj(wbits=zlib.MAX_WBITS | 32)
        content, end = bytearray(), header.start()
        while end < len(text) and not decompressor.eof and len(content) <= limit:
            chunk = text[end : end + _DECOMPRESS_CHUNK_BYTES].encode(
                "latin-1", errors="replace"
            )
            end += len(chunk)
            try:
                content += decompressor.decompress(chunk, limit + 1 - len(content))
            except (OSError, zlib.error, lzma.LZMAError):
                break
        if content:
            span = header.start(), end - len(decompressor.unused_data)
            yield content.decode("latin-1"), lambda _start, _end, span=span: span


_UNICODE_OBFUSCATION_PATTERNS = (
    r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2}",
    r"&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};",
    # UTF-16 null bytes, zero-width characters and full-width ASCII.
    "\\x00+|[\u200b-\u200d\u2060\ufeff\uff01-\uff5e]",
    # Zero-width and full-width characters as UTF-8 bytes.
    "\xe2[\x80\x81][\x80-\xbf]|\xef[\xbb-\xbd][\x80-\xbf]",
)
# Magic bytes of gzip, zlib, bzip2 and xz streams.
_COMPRESSION_HEADERS = (
    "\x1f\x8b\x08",
    "x[\x01\\^\x9c\xda]",
    "BZh[1-9]1AY&SY",
    "\xfd7zXZ",
)
# Runs under 16 decoded bytes are too short for a secret. Full-length lines wrap onto the next.
_BASE64_PATTERN = r"(?:[A-Za-z0-9+/]{60,76}\r?\n)+[A-Za-z0-9+/]*|[A-Za-z0-9+/_-]{22,}"
_HEX_PATTERN = "[0-9A-Fa-f]{32,}"

ENCODINGS = (
    Encoding(
        "url",
        re.compile("%[0-9A-Fa-f]{2}"),
        partial(_decode_escaped_lines, _decode_percent_escape),
    ),
    Encoding(
        "unicode",
        re.compile("|".join(_UNICODE_OBFUSCATION_PATTERNS)),
        partial(_decode_escaped_lines, _decode_unicode_escape),
    ),
    Encoding("base64", re.compile(_BASE64_PATTERN), _decode_base64_runs),
    Encoding("hex", re.compile(_HEX_PATTERN), _decode_hex_runs),
    Encoding(
        "compressed", re.compile("|".join(_COMPRESSION_HEADERS)), _decompress_streams
    ),
)
