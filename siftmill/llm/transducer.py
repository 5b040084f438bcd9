"""Byte-pair encoding as a transducer with bounded lookahead (Berglund and van der Merwe, 2023)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

# (left token id, right token id, merged token id)
Merge = tuple[int, int, int]


class MergeList:
    """BPE merge rules in priority order, over a base vocabulary of single-byte tokens.

    A pre-token's last byte takes its id from ``last_byte_ids``, to support vocabularies with an
    end-of-word marker. Every token must be created before any merge uses it, as in BPE training.
    """

    def __init__(
        self,
        merges: Sequence[Merge],
        byte_ids: Sequence[int],
        last_byte_ids: Sequence[int],
    ):
        self._byte_ids = byte_ids
        self._last_byte_ids = last_byte_ids
        self._results = [result for _, _, result in merges]
        self._lengths = dict.fromkeys([*byte_ids, *last_byte_ids], 1)
        used_ids: set[int] = set()
        for left, right, result in merges:
            if (
                result in used_ids
                or left not in self._lengths
                or right not in self._lengths
            ):
                raise ValueError(
                    "a merge uses a token before it is made; no lookahead suffices"
                )
            used_ids.update((left, right))
            self._lengths[result] = self._lengths[left] + self._lengths[right]
        # Merge ranks, indexed as [left][right]. Index -1 is a sentinel token that never merges.
        self._ranks: list[dict[int, int]] = [{} for _ in range(max(self._lengths) + 2)]
        for rank, (left, right, _) in enumerate(merges):
            self._ranks[left][right] = rank
        self.lookahead = self._sufficient_lookahead(merges)
        # The window must fit at least one token followed by the lookahead.
        self.window = self.lookahead + max(self.lookahead, *self._lengths.values())

    def _sufficient_lookahead(self, merges: Sequence[Merge]) -> int:
        """Return an upper bound on the number of trailing bytes whose tokens can still change.

        Unread bytes affect earlier ones only through a chain of merges of decreasing priority, each
        of which makes one more token unstable. ``max_suffix`` maps each token to the length of the
        longest unstable suffix that can start with it. One byte is added because the last byte
        read may turn out to end a word.
        """
        max_suffix = dict.fromkeys(self._lengths, 0)
        for left, right, result in merges:
            max_suffix[left] = max(
                max_suffix[left], self._lengths[left] + max_suffix[right]
            )
            max_suffix[result] = max(max_suffix[result], max_suffix[left])
        return max(max_suffix.values()) + 1

    def encode(self, pre_token: bytes) -> Iterable[int]:
        """Encode a pre-token as token ids. Nearly all pre-tokens fit in a single window."""
        if 0 < len(pre_token) <= self.window:
            return self._merged(pre_token, ends_word=True)
        return self.transduce([pre_token])

    def transduce(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Encode one pre-token streamed in ``chunks``, yielding each token id once it is stable.

        At most ``window`` bytes are buffered, regardless of the pre-token's length.
        """
        buffer, window = b"", self.window
        for chunk in chunks:
            offset = 0
            while len(buffer) + len(chunk) - offset > window:
                read_size = window - len(buffer)
                buffer = buffer + chunk[offset : offset + read_size]
                offset = offset + read_size
                for token in self._merged(buffer, ends_word=False):
                    if len(buffer) - self._lengths[token] < self.lookahead:
                        break
                    buffer = buffer[self._lengths[token] :]
                    yield token
            buffer += chunk[offset:]
        if buffer:
            yield from self._merged(buffer, ends_word=True)

    def _merged(self, buffer: bytes, ends_word: bool) -> list[int]:
        """Repeatedly apply the highest-priority merge, leftmost first, until none applies."""
        tokens = list(map(self._byte_ids.__getitem__, buffer))
        if ends_word:
            tokens[-1] = self._last_byte_ids[buffer[-1]]
        merge_ranks, results = self._ranks, self._results
        no_merge_rank = len(results)
        # Append a sentinel that never merges. Negative indexing makes it guard the start as well.
        tokens.append(-1)
        ranks = [
            merge_ranks[left].get(right, no_merge_rank)
            for left, right in pairwise(tokens)
        ]
        ranks.append(no_merge_rank)
        while (best_rank := min(ranks)) < no_merge_rank:
            i = ranks.index(best_rank)
            del tokens[i], ranks[i]
            tokens[i] = token = results[best_rank]
            ranks[i - 1] = merge_ranks[tokens[i - 1]].get(token, no_merge_rank)
            ranks[i] = merge_ranks[token].get(tokens[i + 1], no_merge_rank)
        tokens.pop()
        return tokens
