"""Find exact word n-gram matches between texts and a set of patterns."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from barledger.llm.arrays import GOLDEN_GAMMA
from barledger.llm.texts import Words

# A prefilter on the leading bits of each n-gram hash rejects most positions before the lookup.
FILTER_BITS = 22


class NgramIndex:
    """Inverted index of pattern n-grams of ``length`` words. Shorter patterns are indexed whole."""

    def __init__(self, patterns: Words, length: int):
        widths = np.minimum(np.diff(patterns.bounds), length)
        self._widths = np.unique(widths).tolist()
        self._holders: dict[int, set[int]] = defaultdict(set)
        for width in self._widths:
            ngrams = _ngram_hashes(patterns.hashes, width)
            for pattern_idx in np.flatnonzero(widths == width).tolist():
                start, end = patterns.bounds[pattern_idx : pattern_idx + 2]
                for ngram in ngrams[start : end - width + 1].tolist():
                    self._holders[ngram].add(pattern_idx)
        self._filter = np.zeros(1 << FILTER_BITS, bool)
        self._filter[np.fromiter(self._holders, np.uint64) >> (64 - FILTER_BITS)] = True

    def find(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, pattern index and word offset of every matching n-gram."""
        for width in self._widths:
            ngrams = _ngram_hashes(words.hashes, width)
            positions = np.flatnonzero(self._filter[ngrams >> (64 - FILTER_BITS)])
            text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
            in_bounds = positions + width <= words.bounds[text_indices + 1]
            columns = (
                text_indices,
                ngrams[positions],
                positions - words.bounds[text_indices],
            )
            for text_idx, ngram, start in zip(
                *(column[in_bounds].tolist() for column in columns)
            ):
                for pattern_idx in self._holders.get(ngram, ()):
                    yield text_idx, pattern_idx, start


def _ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window of ``width`` words."""
    ngrams = hashes[: max(len(hashes) - width + 1, 0)].copy()
    for shift in range(1, width):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[shift : shift + len(ngrams)]
    return ngrams
