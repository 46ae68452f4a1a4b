"""Detect benchmark items in texts using sliding-window SimHash and shingle matching.

The search uses multi-index hashing (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012):
a fingerprint within the Hamming radius differs by at most a third of the radius in at least one of three blocks.

This handles full copies, but no radius separates partial copies from unrelated text. To find those, every shingle
of a text is looked up in an inverted index of item shingles, which finds all windows that are similar enough.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from shelfcast.llm.batches import ragged_range
from shelfcast.llm.hamming import BITS, bit_flip_masks, block_bounds
from shelfcast.llm.words import JoinedWords, Vocabulary, WordSplitter, shingle_hashes

_BLOCKS = 3

# Bit counts are accumulated in single bytes, so a window must have fewer than 256 words.
_MAX_WINDOW_SIZE = 224

# Selects the low bits of a shingle hash to index a boolean prefilter, which avoids most binary searches.
_SLOT_MASK = (1 << 22) - 1

# Upper bound on the floating-point error in cumulative sums of weights.
_ROUNDING_TOLERANCE = 1e-6


class Item(NamedTuple):
    """A benchmark item: its word hashes, and the weight of each distinct shingle."""

    item_id: int | None
    words: np.ndarray
    weights: dict[int, float]


class Leak(NamedTuple):
    """The item-sized window of a text that is most similar to a benchmark item."""

    item_id: int | None
    first_word: int
    n_words: int
    similarity: float


def window_size(item_length: int) -> int:
    """Return 7/8 of the item length, capped and rounded down to three significant bits to limit distinct sizes."""
    size = min(item_length - item_length // 8, _MAX_WINDOW_SIZE)
    shift = max(size.bit_length() - 3, 0)
    return size >> shift << shift


def window_step(size: int) -> int:
    """Return the window stride in words, small enough that a full copy of an item always contains a window."""
    return size // 8 + 1


def entries_per_window(radius: int) -> int:
    """Return the number of index entries needed for one item window."""
    return sum(
        len(bit_flip_masks(width, radius // _BLOCKS))
        for _, width in block_bounds(_BLOCKS)
    )


class BitCounts:
    """Per-bit prefix sums over word hashes, used to compute any window's SimHash with one subtraction.

    Eight one-byte counters are packed into each 64-bit integer. Overflows cancel out in the subtraction.
    """

    def __init__(self, words: np.ndarray):
        self._running = np.zeros((len(words) + 1, BITS // 8), np.uint64)
        bits = (
            np.unpackbits(words.view(np.uint8)).view(np.uint64).reshape(-1, BITS // 8)
        )
        np.cumsum(bits, axis=0, out=self._running[1:])

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return the SimHash of each window of ``size`` words: the bits set in more than half of its word hashes."""
        bit_counts = self._running.take(starts + size, axis=0)
        bit_counts -= self._running.take(starts, axis=0)
        return np.packbits(bit_counts.view(np.uint8) > size // 2).view(np.uint64)


class HammingIndex:
    """Finds every indexed fingerprint within Hamming distance ``radius`` of a query.

    Each fingerprint is indexed under all nearby values of its blocks, so a query needs only one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for shift, width in block_bounds(_BLOCKS):
            values = self._block(fingerprints, shift, width)[:, None] ^ np.array(
                bit_flip_masks(width, radius // _BLOCKS)
            )
            entries = np.sort(
                (values << 32 | np.arange(len(fingerprints))[:, None]).ravel()
            )
            keys = (entries >> 32).astype(np.int32)
            postings = entries.astype(np.int32)
            bounds = np.flatnonzero(np.diff(keys, prepend=-1, append=-1)).astype(
                np.int32
            )
            is_key = np.zeros(1 << width, bool)
            is_key[keys] = True
            self._tables.append(
                (shift, width, is_key, keys[bounds[:-1]], bounds, postings)
            )

    @staticmethod
    def _block(fingerprints: np.ndarray, shift: int, width: int) -> np.ndarray:
        return (fingerprints.view(np.int64) >> shift) & ((1 << width) - 1)

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and fingerprint indices of pairs within the radius, per block. Pairs may repeat across blocks."""
        for shift, width, is_key, keys, bounds, postings in self._tables:
            values = self._block(queries, shift, width)
            hits = np.flatnonzero(is_key[values])
            buckets = np.searchsorted(keys, values[hits].astype(np.int32))
            hit_idx, bucket_offsets = ragged_range(
                bounds[buckets + 1] - bounds[buckets]
            )
            query_idx = hits[hit_idx]
            match_idx = postings[bounds[buckets][hit_idx] + bucket_offsets]
            within_radius = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[match_idx])
                <= self._radius
            )
            yield query_idx[within_radius], match_idx[within_radius]


class ShingleIndex:
    """An inverted index that finds every (text, item) pair where an item-sized window may reach ``min_similarity``.

    An item's lowest-weight shingles, which are common to many items, are assumed to match instead of being indexed,
    as long as they total less than a quarter of the required weight.
    """

    def __init__(
        self, items: Sequence[Item], shingle_words: int, min_similarity: float
    ):
        self._shingle_words = shingle_words
        self._needed = np.zeros(len(items))
        entries = []
        self._reach = np.array(
            [len(item.words) - shingle_words for item in items], np.int64
        )
        for item_idx, item in enumerate(items):
            required_weight = min_similarity * sum(item.weights.values())
            pruned_weight = 0.0
            for shingle, weight in sorted(
                item.weights.items(), key=lambda entry: entry[1]
            ):
                if weight < 1 and pruned_weight + weight < required_weight / 4:
                    pruned_weight += weight
                else:
                    entries.append((shingle, item_idx, weight))
            self._needed[item_idx] = (
                required_weight - pruned_weight - _ROUNDING_TOLERANCE
            )
        self._entries = np.array(
            sorted(entries),
            [("shingle", np.int64), ("number", np.int64), ("weight", float)],
        )
        self._known = Vocabulary(self._entries["shingle"])
        self._bounds = np.append(
            np.searchsorted(self._entries["shingle"], self._known.hashes), len(entries)
        )
        self._is_slot = np.zeros(_SLOT_MASK + 1, bool)
        self._is_slot[self._known.hashes & _SLOT_MASK] = True

    def search(self, words: JoinedWords) -> set[tuple[int, int]]:
        """Return candidate (text index, item index) pairs.

        Every occurrence of a repeated shingle is counted, so the result may include false positives.
        """
        shingles = shingle_hashes(words.hashes, self._shingle_words).view(np.int64)
        query_idx = np.flatnonzero(self._is_slot[shingles & _SLOT_MASK])
        hits, buckets = self._known.find(shingles[query_idx])
        hit_idx, bucket_offsets = ragged_range(
            self._bounds[buckets + 1] - self._bounds[buckets]
        )
        entries = self._entries[self._bounds[buckets][hit_idx] + bucket_offsets]
        order = np.argsort(entries["number"], kind="stable")
        item_indices = entries["number"][order]
        positions = query_idx[hits][hit_idx][order]
        keys = item_indices << 32 | positions
        prefix_sums = np.append(0, np.cumsum(entries["weight"][order]))
        ends = np.searchsorted(keys, keys + self._reach[item_indices], "right")
        meets_threshold = (
            prefix_sums[ends] - prefix_sums[:-1] >= self._needed[item_indices]
        )
        return set(
            zip(
                words.texts_at(positions[meets_threshold]).tolist(),
                item_indices[meets_threshold].tolist(),
            )
        )


class LeakFinder:
    """Finds benchmark leaks in a batch of texts. Each text's leaks are returned in item order."""

    def __init__(
        self,
        items: Sequence[Item],
        radius: int,
        shingle_words: int,
        min_similarity: float,
    ):
        self._items = items
        self._shingle_words = shingle_words
        self._min_similarity = min_similarity
        self._split = WordSplitter()
        self._shingles = ShingleIndex(items, shingle_words, min_similarity)
        windows_by_size = defaultdict(list)
        for item_idx, item in enumerate(items):
            size = window_size(len(item.words))
            offsets = np.arange(len(item.words) - size + 1)
            fingerprints = BitCounts(item.words).fingerprints(offsets, size)
            windows_by_size[size].append(
                (fingerprints, np.full(len(offsets), item_idx), offsets)
            )
        self._indexes = {}
        for size, windows in windows_by_size.items():
            fingerprints, item_indices, offsets = map(np.concatenate, zip(*windows))
            self._indexes[size] = (
                HammingIndex(fingerprints, radius),
                item_indices,
                offsets,
            )

    def __call__(self, texts: list[str]) -> list[list[Leak]]:
        words = [self._split(text.casefold()).hashes for text in texts]
        best_leaks = [{} for _ in texts]

        def update_best_leak(row: int, item_idx: int, start: int) -> None:
            leak = self._measure(self._items[item_idx], words[row], start)
            current = best_leaks[row].get(item_idx)
            if leak.similarity >= self._min_similarity and (
                current is None or leak.similarity > current.similarity
            ):
                best_leaks[row][item_idx] = leak

        for candidate in sorted(self._candidates(words)):
            update_best_leak(*candidate)
        for row, item_idx in self._shingles.search(
            JoinedWords(np.concatenate(words), np.cumsum([0, *map(len, words)]))
        ):
            if (
                item_idx not in best_leaks[row]
                or best_leaks[row][item_idx].similarity < 1
            ):
                for start in self._best_starts(self._items[item_idx], words[row]):
                    update_best_leak(row, item_idx, start)
        return [[leaks[item_idx] for item_idx in sorted(leaks)] for leaks in best_leaks]

    def _candidates(self, words: list[np.ndarray]) -> set[tuple[int, int, int]]:
        """Return (text index, item index, implied start word of the item) for each SimHash window match."""
        lengths = np.array([len(text) for text in words])
        text_offsets = np.cumsum(lengths) - lengths
        counts = BitCounts(np.concatenate(words))
        candidates = set()
        for size, (index, item_indices, offsets) in self._indexes.items():
            step = window_step(size)
            rows, window_idx = ragged_range(np.maximum((lengths - size) // step + 1, 0))
            for query_idx, match_idx in index.search(
                counts.fingerprints(text_offsets[rows] + window_idx * step, size)
            ):
                starts = window_idx[query_idx] * step - offsets[match_idx]
                candidates.update(
                    zip(
                        rows[query_idx].tolist(),
                        item_indices[match_idx].tolist(),
                        starts.tolist(),
                    )
                )
        return candidates

    def _best_starts(self, item: Item, words: np.ndarray) -> list[int]:
        """Return the positions of matching shingles that start the windows with the highest matched weight."""
        shingles = shingle_hashes(words, self._shingle_words).view(np.int64)
        positions = np.flatnonzero(np.isin(shingles, list(item.weights)))
        max_offset = len(item.words) - self._shingle_words
        deltas = np.zeros(len(shingles) + 1)
        last_seen = {}
        for position, shingle in zip(positions.tolist(), shingles[positions].tolist()):
            deltas[
                max(position - max_offset, last_seen.get(shingle, -1) + 1)
            ] += item.weights[shingle]
            deltas[position + 1] -= item.weights[shingle]
            last_seen[shingle] = position
        matched_weights = np.cumsum(deltas)[positions]
        return positions[
            matched_weights >= matched_weights.max(initial=0) - _ROUNDING_TOLERANCE
        ].tolist()

    def _measure(self, item: Item, words: np.ndarray, start: int) -> Leak:
        start = max(min(start, len(words) - len(item.words)), 0)
        window = words[start : start + len(item.words)]
        window_shingles = set(
            shingle_hashes(window, self._shingle_words).view(np.int64).tolist()
        )
        matched_weight = sum(
            weight
            for shingle, weight in item.weights.items()
            if shingle in window_shingles
        )
        return Leak(
            item.item_id,
            start,
            len(window),
            matched_weight / sum(item.weights.values()),
        )
