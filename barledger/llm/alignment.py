"""Gapped alignment of a short word sequence against a longer one."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

# Allowed span of a match, as a multiple of the pattern length.
MAX_STRETCH = 1.5


class Alignment(NamedTuple):
    """A span from ``start`` to ``end`` that contains ``matched`` pattern words in order."""

    matched: int
    start: int
    end: int


class Pattern:
    """A word pattern for the bit-parallel longest common subsequence (LCS) of Hyyrö (2004)."""

    def __init__(self, words: Sequence[int]):
        self.size = len(words)
        self._forward = _build_position_masks(words)
        self._backward = _build_position_masks(words[::-1])

    def align(self, words: Sequence[int], min_matches: int) -> Alignment | None:
        """Return the span of ``words`` with the longest LCS, or None if it is below ``min_matches``."""
        if self._scan(self._forward, words)[0] < min_matches:
            return None
        stride = max(1, self.size // 4)
        window_size = int(MAX_STRETCH * self.size) + stride
        best = Alignment(0, 0, 0)
        for start in range(0, max(len(words) - window_size, 0) + stride, stride):
            matched, consumed = self._scan(
                self._forward, words[start : start + window_size]
            )
            if matched > best.matched:
                best = Alignment(matched, start, start + consumed)
        if best.matched < min_matches:
            return None
        _, consumed = self._scan(self._backward, reversed(words[best.start : best.end]))
        return best._replace(start=best.end - consumed)

    def _scan(self, masks: dict[int, int], words: Iterable[int]) -> tuple[int, int]:
        """Return the LCS length and the length of the shortest prefix of ``words`` that reaches it."""
        unmatched = full_mask = (1 << self.size) - 1
        lcs_length = prefix_length = 0
        for position, word in enumerate(words, 1):
            if word in masks and (matches := unmatched & masks[word]):
                sum_with_carry = unmatched + matches
                unmatched = (sum_with_carry | (unmatched - matches)) & full_mask
                if sum_with_carry > full_mask:
                    lcs_length = lcs_length + 1
                    prefix_length = position
        return lcs_length, prefix_length


def ngrams(words: Sequence[int], size: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[offset:] for offset in range(size))))


def _build_position_masks(words: Sequence[int]) -> dict[int, int]:
    """Map each word to a bitmask of the positions where it occurs."""
    masks: dict[int, int] = {}
    for position, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << position
    return masks
