"""Approximate passage search using CGK embeddings and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a string: each step
emits the current symbol, and a random bit for that step and symbol decides whether to advance.
Walks over similar strings resynchronise after an edit, so a small edit distance maps to a small
Hamming distance. Such strings then collide in a hash table keyed on a few sampled steps.

Each additional edit makes resynchronisation less likely, so, following Zhang and Zhang (2017), a
passage is embedded from several start positions, with a window width derived from passage length.
Start positions depend only on local content, so a text and a passage select the same ones.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Protocol

import numpy as np

TABLES_PER_WALK = 4
SAMPLED_STEPS = 14
MAX_WALKS = 8

# Maximum expected edits per window. Limits the window width, as walks rarely tolerate more edits.
EDITS_PER_WINDOW = 2.4

# Number of synthetic copies used to measure index recall, and the padding on each side of a copy.
RECALL_TRIALS = 1000
CONTEXT_BYTES = 32

# Chunk size in bytes, chosen so that a chunk's window embeddings fit in the CPU cache.
SCAN_BYTES = 2**17


@dataclass(frozen=True)
class Walk:
    """A CGK embedding, defined by per-step multipliers, and the steps its hash tables sample."""

    multipliers: np.ndarray
    samples: np.ndarray
    salts: np.ndarray

    @classmethod
    def draw(cls, width: int, rng: np.random.Generator) -> "Walk":
        # A walk advances every second step on average, so further steps would mostly emit padding.
        num_steps = 2 * width
        samples = [
            rng.permutation(num_steps)[:SAMPLED_STEPS] for _ in range(TABLES_PER_WALK)
        ]
        salts = rng.integers(2**64, size=TABLES_PER_WALK, dtype=np.uint64)
        return cls(
            rng.integers(256, size=num_steps, dtype=np.uint8), np.array(samples), salts
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Embed each row of ``windows`` as a column. Rows must end in 0, which halts the walk."""
        symbols = windows.ravel()
        pointers = np.arange(0, windows.size, windows.shape[1])
        embeddings = np.empty((len(self.multipliers), len(windows)), np.uint8)
        for step_output, multiplier in zip(embeddings, self.multipliers, strict=True):
            symbols.take(pointers, out=step_output, mode="clip")
            pointers += step_output * multiplier > 127
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return 64-bit hash keys, with one row per table and one column per window."""
        embeddings = self.embed(windows)
        keys = np.repeat(self.salts[:, None], len(windows), axis=1)
        for high_steps, low_steps in self.samples.T.reshape(-1, 2, TABLES_PER_WALK):
            keys += (
                embeddings[high_steps].astype(np.uint16) << 8 | embeddings[low_steps]
            )
            keys *= 0x9E3779B97F4A7C15
        return keys


class KeyStrategy(Protocol):
    """Generates hash keys for texts. Only passage keys at multiples of ``stride`` are indexed."""

    stride: int

    def keys(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]: ...

    def join(self, texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]: ...


@dataclass(frozen=True)
class HashScheme:
    """Hashes windows of ``width`` bytes, at most ``spacing`` apart, with a set of CGK walks."""

    width: int
    spacing: int
    walks: tuple[Walk, ...] = ()
    stride: ClassVar[int] = 1

    def keys(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the window start positions in ``text`` and their keys in all tables, in chunks."""
        margin = self.width + self.spacing
        data = np.frombuffer(bytes(margin) + text + bytes(margin), np.uint8)
        for offset in range(0, len(text), SCAN_BYTES):
            chunk = data[offset : offset + SCAN_BYTES + 2 * margin]
            starts = _winnow(chunk, self.spacing)
            starts = starts[(starts >= margin) & (starts < len(chunk) - margin)]
            starts = starts[(chunk[starts] > 0) & (chunk[starts + self.width - 1] > 0)]
            windows = np.lib.stride_tricks.sliding_window_view(chunk, self.width + 1)[
                starts
            ]
            windows[:, -1] = 0
            yield starts + offset - margin, np.vstack(
                [walk.keys(windows) for walk in self.walks]
            )

    def join(self, texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
        """Concatenate ``texts``, zero-padded to isolate them, and also return their offsets."""
        gap = self.width + self.spacing
        return bytes(gap).join(texts), np.cumsum(
            [0, *(len(text) + gap for text in texts)]
        )


class PassageIndex:
    """A hash index over passages. Passages and query texts must not contain zero bytes."""

    def __init__(self, passages: Sequence[bytes], scheme: KeyStrategy):
        self.scheme = scheme
        joined, offsets = scheme.join(passages)
        starts, keys = map(np.hstack, zip(*scheme.keys(joined), strict=True))
        passage_ids, positions = _to_local_offsets(starts, offsets)
        is_indexed = positions % scheme.stride == 0
        keys, passage_ids = keys[:, is_indexed], np.repeat(
            passage_ids[is_indexed].astype(np.int32), len(keys)
        )
        order = np.argsort(keys.T, axis=None, kind="stable")
        keys = keys.T.ravel()[order]
        passage_ids = passage_ids[order]
        is_new = np.append(
            True, (keys[1:] != keys[:-1]) | (passage_ids[1:] != passage_ids[:-1])
        )
        self._keys = keys[is_new]
        self._owners = passage_ids[is_new]
        # A bitmap of key prefixes rejects most absent keys without a binary search.
        self._shift = 64 - min(len(self._keys).bit_length() + 4, 26)
        self._occupied = np.zeros(2 ** (64 - self._shift), bool)
        self._occupied[self._keys >> self._shift] = True

    def candidates(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return hash collisions as sorted, distinct (text, passage, position in text) rows."""
        joined, offsets = self.scheme.join(texts)
        chunks = [np.empty((0, 3), np.int64)]
        for starts, keys in self.scheme.keys(joined):
            prefix_hits = np.flatnonzero(
                self._occupied.take((keys >> self._shift).view(np.int64))
            )
            query_idx, entry_idx = self._look_up(keys.ravel()[prefix_hits])
            query_starts = starts[prefix_hits[query_idx] % keys.shape[1]]
            collisions = np.unique(query_starts << 31 | self._owners[entry_idx])
            text_idx, position = _to_local_offsets(collisions >> 31, offsets)
            chunks.append(
                np.column_stack([text_idx, collisions & (2**31 - 1), position])
            )
        rows = np.vstack(chunks)
        return rows[np.lexsort(rows.T[::-1])]

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``keys`` and in the index of every pair of equal keys."""
        first = np.searchsorted(self._keys, keys)
        hits = np.flatnonzero(self._keys.take(first, mode="clip") == keys)
        counts = np.searchsorted(self._keys, keys[hits], "right") - first[hits]
        run_offsets = np.arange(counts.sum()) - np.repeat(
            np.cumsum(counts) - counts, counts
        )
        return np.repeat(hits, counts), np.repeat(first[hits], counts) + run_offsets


def window_width(passage_bytes: int, edit_rate: float) -> int:
    """Return a window width of at most two thirds of a passage, leaving a third for its start."""
    return min(2 * passage_bytes // 3, round(EDITS_PER_WINDOW / max(edit_rate, 0.01)))


def length_bucket(passage_bytes: int) -> int:
    """Return the length bucket. Lengths in a bucket differ by a factor of less than sqrt(2)."""
    return (passage_bytes**2).bit_length()


def calibrate_scheme(
    passages: Sequence[bytes], edit_rate: float, target_recall: float, seed: int
) -> HashScheme:
    """Add walks, then shrink windows, until recall on edited ``passages`` meets the target.

    Each copy has the maximum allowed number of edits, at random positions. Every length bucket must
    reach ``target_recall`` separately, since long passages would mask misses on short ones. Window
    width plus spacing fits within the shortest passage, so an exact copy is always found.
    """
    rng = np.random.default_rng(seed)
    width = window_width(min(map(len, passages)), edit_rate)
    buckets = defaultdict(list)
    for i in rng.permutation(len(passages)):
        # Extra length only makes a collision more likely, so testing a prefix is conservative.
        prefix = passages[i][: 8 * width]
        buckets[length_bucket(len(prefix))].append(prefix)
    samples, source_idx = [], np.empty(0, int)
    for bucket in buckets.values():
        source_idx = np.append(
            source_idx, len(samples) + np.arange(RECALL_TRIALS) % len(bucket)
        )
        samples += bucket[:RECALL_TRIALS]
    copies = [
        apply_random_edits(samples[i], int(edit_rate * len(samples[i])), rng)
        for i in source_idx
    ]
    while width >= 4:
        scheme = HashScheme(width, width // 2)
        found = np.zeros(len(copies), bool)
        for _ in range(MAX_WALKS):
            walk = Walk.draw(width, rng)
            scheme = replace(scheme, walks=(*scheme.walks, walk))
            index = PassageIndex(samples, replace(scheme, walks=(walk,)))
            copy_idx, passage_idx, _ = index.candidates(copies).T
            found[copy_idx[source_idx[copy_idx] == passage_idx]] = True
            if (
                found.reshape(len(buckets), RECALL_TRIALS).mean(axis=1).min()
                >= target_recall
            ):
                return scheme
        width = 3 * width // 4
    raise ValueError(
        f"a recall of {target_recall} is out of reach at an edit rate of {edit_rate}"
    )


def apply_random_edits(
    passage: bytes, num_edits: int, rng: np.random.Generator
) -> bytes:
    """Apply random insertions, deletions and substitutions, then pad with random symbols."""
    symbols = bytes(
        rng.choice(np.frombuffer(passage, np.uint8), num_edits + 2 * CONTEXT_BYTES)
    )
    edited = bytearray(passage)
    for i, (relative_pos, kind) in enumerate(rng.random((num_edits, 2)).tolist()):
        pos = int(relative_pos * len(edited))
        deletes = kind > 1 / 3
        inserts = kind < 2 / 3
        edited[pos : pos + deletes] = symbols[i : i + inserts]
    return symbols[num_edits:-CONTEXT_BYTES] + edited + symbols[-CONTEXT_BYTES:]


def _winnow(data: np.ndarray, spacing: int) -> np.ndarray:
    """Return positions whose 3-gram hash is the minimum in some window of ``spacing`` positions."""
    symbols = data.astype(np.uint16)
    hashes = ((symbols[:-2] * 40503 + symbols[1:-1]) * 40503 + symbols[2:]) * 40503
    window_minima = _sliding_reduce(np.minimum, hashes, spacing)
    max_of_minima = _sliding_reduce(
        np.maximum, np.pad(window_minima, spacing - 1), spacing
    )
    return np.flatnonzero(max_of_minima == hashes)


def _sliding_reduce(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def _to_local_offsets(
    positions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    text_idx = np.searchsorted(offsets, positions, "right") - 1
    return text_idx, positions - offsets[text_idx]
