"""Detect credentials in text, including inside arbitrarily nested encodings.

The scan is breadth-first, starting from the original text. Each layer is scanned and any content
decoded from it is queued as another layer, until no new layers remain. Findings are mapped back
through their layers to the corresponding span of the original text.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from siftmill.llm.decoders import ENCODINGS, Encoding, SpanMapper
from siftmill.llm.tables import (
    limit_arrow_batch_size,
    doc_id,
    map_batches,
    valid_text,
    text_or_empty,
)

OPAQUE = "opaque"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    Leftmost, non-overlapping matches are reported if ``group`` captures at least ``min_length``
    characters. The pattern must behave the same in Python and in RE2, which is used as a
    prefilter to skip clean texts.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=1,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)


class Finding(NamedTuple):
    """A matched span in code points (end exclusive), with its ``encodings`` outermost first."""

    kind: str
    start: int
    end: int
    encodings: list[str]


@dataclass(frozen=True)
class _Origin:
    """The lineage of a decoded layer. The original text has no origin."""

    encoding: str
    locate: SpanMapper
    parent: _Origin | None


def _map_finding_to_source(
    kind: str, start: int, end: int, origin: _Origin | None
) -> Finding:
    encodings = []
    while origin:
        encodings.append(origin.encoding)
        (start, end), origin = origin.locate(start, end), origin.parent
    return Finding(kind, start, end, encodings[::-1])


@dataclass(frozen=True)
class SecretScanner:
    """A scanner configured with the rules to match and the encodings to decode.

    To guard against decompression bombs, the total size of a text's decoded layers is limited to
    ``allowance + expansion * len(text)`` characters. A span that would exceed this budget is
    reported in full as an ``opaque`` finding, so nothing is silently skipped.
    """

    rules: Sequence[SecretRule] = RULES
    encodings: Sequence[Encoding] = ENCODINGS
    allowance: int = 1 << 24
    expansion: int = 32

    def scan(self, text: str) -> list[Finding]:
        """Return findings sorted by start, then rule, keeping the least nested of any duplicates."""
        unique: dict[tuple, Finding] = {}
        for finding in self._findings(text):
            unique.setdefault(finding[:3], finding)
        kind_order = [*(rule.kind for rule in self.rules), OPAQUE]
        return sorted(
            unique.values(), key=lambda f: (f.start, kind_order.index(f.kind), f.end)
        )

    def _findings(self, text: str) -> Iterator[Finding]:
        budget = self.allowance + self.expansion * len(text)
        queue: deque[tuple[str, _Origin | None]] = deque([(text, None)])
        # A repeated span and content means a cycle, or the same layer decoded in another order.
        seen = {(0, len(text), text)}
        while queue:
            layer, origin = queue.popleft()
            for rule in self.rules:
                for match in re.finditer(rule.pattern, layer, re.ASCII):
                    if len(match[rule.group]) >= rule.min_length:
                        yield _map_finding_to_source(rule.kind, *match.span(), origin)
            for encoding in self.encodings:
                for decoded, span_mapper in encoding.decode(
                    encoding.pattern, layer, budget
                ):
                    decoded_origin = _Origin(encoding.name, span_mapper, origin)
                    opaque_finding = _map_finding_to_source(
                        OPAQUE, 0, len(decoded), decoded_origin
                    )
                    if (opaque_finding.start, opaque_finding.end, decoded) in seen:
                        continue
                    if len(decoded) > budget:
                        yield opaque_finding
                        continue
                    budget -= len(decoded)
                    seen.add((opaque_finding.start, opaque_finding.end, decoded))
                    queue.append((decoded, decoded_origin))

    def scan_all(self, texts: pa.Array) -> list[list[Finding]]:
        """Return findings per text, fully scanning only those that match a rule or an encoding."""
        patterns = [rule.pattern for rule in self.rules]
        patterns += [encoding.pattern.pattern for encoding in self.encodings]
        mask = pc.match_substring_regex(texts, "|".join(patterns)).to_pylist()
        return [
            self.scan(texts[i].as_py()) if matched else []
            for i, matched in enumerate(mask)
        ]


def find_secrets(
    docs_df: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return each document's ``doc_id`` and ``findings``, an array of :class:`Finding` structs.

    Null and empty texts have no findings, and long texts are never truncated. Findings of
    different kinds may overlap. Rows are scanned independently, so null and duplicate ids are
    preserved. Empty input returns no rows; other columns are ignored.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [batch["doc_id"], scanner.scan_all(batch["text"])]

    finding_type = (
        "struct<kind: string, start: int, end: int, encodings: array<string>>"
    )
    schema = f"doc_id bigint, findings array<{finding_type}>"
    return map_batches(
        docs_df.select(doc_id(), text_or_empty()), scan_partition, schema
    )


def redact_secrets(
    docs_df: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace the spans of ``text`` that :func:`find_secrets` detects with ``marker``.

    Overlapping findings share one marker. All rows and other columns are preserved, and null
    text stays null.
    """

    def redact_text(text: str | None, findings: list[Finding]) -> str | None:
        parts, offset = [], 0
        for finding in findings:
            if finding.start >= offset:
                parts += [text[offset : finding.start], marker]
            offset = max(offset, finding.end)
        return "".join([*parts, text[offset:]]) if findings else text

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), scanner.scan_all(texts)), pa.string()
        )

    limit_arrow_batch_size(docs_df.sparkSession)
    return docs_df.withColumn("text", arrow_udf(redact, "string")(valid_text()))
