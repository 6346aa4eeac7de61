"""Word-level suffix arrays for finding benchmark items in a shard of documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellmart.llm.blocks import as_bytes
from cellmart.llm.words import NON_ALPHANUMERIC, TokenizedTexts, split_words

OVERLAP_SCHEMA = (
    "n_words long, item_ids array<string>, "
    "matches array<struct<start: long, length: long, item_id: string, item_start: long>>"
)

_NO_WORD = -1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. Symbols must be non-negative, and the last must be unique.

    Uses Larsson-Sadakane prefix doubling, where each pass sorts only the suffixes that are still tied.
    """
    num_symbols = len(symbols)
    order = np.arange(num_symbols)
    ranks = np.empty(num_symbols, np.int64)
    tied, prefix_length = np.arange(num_symbols), 2
    keys = symbols * (symbols.max() + 1) + np.append(symbols[1:], 0)
    while len(tied):
        key_order = np.argsort(keys)
        order[tied], keys = order[tied][key_order], keys[key_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[order[tied]] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = ranks[order[tied]] * num_symbols + ranks[order[tied] + prefix_length]
        prefix_length *= 2
    return order


@dataclass(frozen=True)
class _SymbolSequence:
    """Texts concatenated into one symbol array, each terminated by a sentinel that never matches."""

    symbols: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(
        cls, words: TokenizedTexts, word_ids: np.ndarray, sentinels: np.ndarray | int
    ) -> _SymbolSequence:
        symbols = np.insert(word_ids.astype(np.int64), words.bounds[1:], sentinels)
        return cls(symbols, words.bounds + np.arange(len(words.bounds)))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to a text index and an offset within that text."""
        text_indices = np.searchsorted(self.starts, positions, side="right") - 1
        return text_indices, positions - self.starts[text_indices]


class _Shard:
    """A batch of documents and their suffix array. Words are compared exactly rather than by hash."""

    def __init__(self, texts: pa.Array):
        self.words = split_words(as_bytes(texts), NON_ALPHANUMERIC)
        self.text = _SymbolSequence.of(
            self.words,
            self.words.ids,
            len(self.words.vocabulary) + np.arange(len(texts)),
        )
        self.suffixes = suffix_array(self.text.symbols)

    def _first_reaching(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Run a vectorized binary search for each range's first suffix whose symbol at ``depth`` is >= its target."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_smaller = (
                self.text.symbols[self.suffixes[middle] + depth] < targets[active]
            )
            low[active[is_smaller]], high[active[~is_smaller]] = (
                middle[is_smaller] + 1,
                middle[~is_smaller],
            )
        return low

    def narrow(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For n = 1, 2, 3..., yield the starts whose n-gram occurs in the shard, with their suffix array ranges."""
        low, high, depth = (
            np.zeros_like(starts),
            np.full_like(starts, len(self.suffixes)),
            0,
        )
        while len(starts):
            low = self._first_reaching(symbols[starts + depth], depth, low, high)
            high = self._first_reaching(symbols[starts + depth] + 1, depth, low, high)
            starts, low, high = (values[low < high] for values in (starts, low, high))
            depth += 1
            yield starts, low, high


class BenchmarkSearch:
    """Searches for every suffix of every benchmark item, one shard at a time."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window_size: int
    ):
        self._item_ids = item_ids
        self._words = split_words(texts, NON_ALPHANUMERIC)
        self._items = _SymbolSequence.of(self._words, self._words.ids, _NO_WORD)
        self._item_at, self._offset_at = self._items.locate(
            np.arange(len(self._items.symbols))
        )
        item_lengths = np.diff(self._words.bounds)[self._item_at]
        self._window_at = np.clip(item_lengths, 1, window_size)
        self._starts = np.flatnonzero(self._offset_at + self._window_at <= item_lengths)

    def __call__(self, texts: pa.Array) -> Iterator[tuple]:
        """Return each text's word count, the ids of items with a matching window, and its maximal matches."""
        shard = _Shard(texts)
        shard_word_ids = (
            pc.index_in(self._words.vocabulary, shard.words.vocabulary)
            .fill_null(_NO_WORD)
            .to_numpy()
        )
        symbols = np.append(shard_word_ids, _NO_WORD)[self._items.symbols]
        item_ids: list[set[str | None]] = [set() for _ in range(len(texts))]
        match_lengths, item_positions = np.zeros((2, len(shard.suffixes)), np.int64)

        for length, hits in enumerate(shard.narrow(symbols, self._starts), 1):
            starts, low, high = (
                values[self._window_at[hits[0]] <= length] for values in hits
            )
            # Identical n-grams share a range and distinct ones have disjoint ranges, so this fits in memory.
            first_indices = np.unique(low, return_index=True)[1]
            sizes = (high - low)[first_indices]
            positions = shard.suffixes[
                np.repeat(high[first_indices] - np.cumsum(sizes), sizes)
                + np.arange(sizes.sum())
            ]
            match_lengths[positions], item_positions[positions] = length, np.repeat(
                starts[first_indices], sizes
            )

            window_hits = np.column_stack([self._item_at[starts], low, high])[
                self._window_at[starts] == length
            ]
            for item_index, range_start, range_end in set(
                map(tuple, window_hits.tolist())
            ):
                for text_index in set(
                    shard.text.locate(shard.suffixes[range_start:range_end])[0].tolist()
                ):
                    item_ids[text_index].add(self._item_ids[item_index])

        matches = self._longest_matches(shard, match_lengths, item_positions)
        sorted_item_ids = (sorted(ids - {None}) for ids in item_ids)
        return zip(
            np.diff(shard.words.bounds).tolist(), sorted_item_ids, matches, strict=True
        )

    def _longest_matches(
        self, shard: _Shard, match_lengths: np.ndarray, item_positions: np.ndarray
    ) -> list[list[tuple]]:
        """Return each text's maximal matches, meaning those not contained in another match."""
        positions = np.flatnonzero(match_lengths)
        running_max_end = np.maximum.accumulate(positions + match_lengths[positions])
        positions = positions[np.diff(running_max_end, prepend=0) > 0]
        matches: list[list[tuple]] = [[] for _ in shard.words.bounds[1:]]
        for position, text_index, start in zip(
            positions, *shard.text.locate(positions), strict=True
        ):
            item_index = self._item_at[item_positions[position]]
            item_start = self._offset_at[item_positions[position]]
            matches[text_index].append(
                (start, match_lengths[position], self._item_ids[item_index], item_start)
            )
        return matches
