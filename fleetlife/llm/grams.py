"""Lossless filters for approximate string matching: a few edits leave most q-grams intact."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from fleetlife.llm import cgk

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Pieces:
    """A ``PassageIndex`` key strategy that splits passages into disjoint ``width``-byte pieces.

    With more pieces than edits, one piece stays intact (pigeonhole principle): no match is missed.
    """

    width: int

    @classmethod
    def suiting(cls, passage_bytes: int, edit_rate: float) -> "Pieces":
        """Choose the widest pieces that outnumber the allowed edits and fit in a 64-bit key."""
        return cls(min(passage_bytes // (int(edit_rate * passage_bytes) + 1), 8))

    @property
    def stride(self) -> int:
        return self.width

    def keys(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every position in ``text`` and the key of the piece starting there, in chunks."""
        qgrams = _extract_qgrams(text)
        for offset in range(0, len(text), cgk.SCAN_BYTES):
            keys = _hash_qgrams(qgrams[offset : offset + cgk.SCAN_BYTES], self.width)
            yield np.arange(offset, offset + len(keys)), keys[None]

    def join(self, texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
        return _concat_with_offsets(texts)


class QGramFilter:
    """Rejects candidate positions with too few of the passage's q-grams nearby (Ukkonen, 1992).

    An edit changes at most ``gram_bytes`` q-grams, so the filter has no false negatives.
    """

    def __init__(
        self, passages: Sequence[bytes], edit_rate: float, gram_bytes: int = 5
    ):
        self._gram_bytes = gram_bytes
        joined, offsets = _concat_with_offsets(passages)
        lengths = np.diff(offsets) - 1
        max_edits = (edit_rate * lengths).astype(int)
        self._reach = lengths + max_edits
        self._needed = lengths + 1 - (max_edits + 1) * gram_bytes
        # Each passage's q-grams are stored from its own bitmap offset, for cache-local lookups.
        self._bits = min(int(lengths.max()).bit_length() + 6, 24)
        self._offsets = offsets * min(2**24 // len(joined), 128)
        self._occupied = np.zeros(self._offsets[-1] + 2**self._bits, bool)
        self._occupied[
            self._slots(joined) + np.repeat(self._offsets[:-1], lengths + 1)[:-1]
        ] = True

    def plausible(self, texts: Sequence[bytes], candidates: np.ndarray) -> np.ndarray:
        """Return the (text, passage, position in text) rows that could be part of a match."""
        joined, text_offsets = _concat_with_offsets(texts)
        qgram_slots, filtered = self._slots(joined), []
        chunk_ids = np.cumsum(2 * self._reach[candidates[:, 1]]) // cgk.SCAN_BYTES
        for rows in np.split(candidates, np.flatnonzero(np.diff(chunk_ids)) + 1):
            is_shared, offsets, _ = self._shared_around(rows, qgram_slots, text_offsets)
            rows = rows[np.add.reduceat(is_shared, offsets) >= self._needed[rows[:, 1]]]
            # For the few remaining rows, the shared q-grams must also fit within one match length.
            is_shared, offsets, sizes = self._shared_around(
                rows, qgram_slots, text_offsets
            )
            prefix_sums = np.append(0, np.cumsum(is_shared))
            ends = np.arange(len(is_shared)) + np.repeat(self._reach[rows[:, 1]], sizes)
            window_counts = (
                prefix_sums[np.minimum(ends, np.repeat(offsets + sizes, sizes))]
                - prefix_sums[:-1]
            )
            filtered.append(
                rows[
                    np.maximum.reduceat(window_counts, offsets)
                    >= self._needed[rows[:, 1]]
                ]
            )
        return np.vstack(filtered)

    def _shared_around(
        self, rows: np.ndarray, qgram_slots: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of nearby q-grams found in the passage, and each row's offset and size."""
        text_idx, passage_idx, position = rows.T
        text_start = text_offsets[text_idx]
        radius = self._reach[passage_idx]
        window_start = text_start + np.maximum(position - radius, 0)
        sizes = (
            np.minimum(text_start + position + radius, text_offsets[text_idx + 1] - 1)
            - window_start
        )
        offsets = np.cumsum(sizes) - sizes
        window_slots = qgram_slots.take(
            np.arange(sizes.sum()) + np.repeat(window_start - offsets, sizes)
        )
        slots = window_slots + np.repeat(self._offsets[passage_idx], sizes)
        return self._occupied.take(slots), offsets, sizes

    def _slots(self, text: bytes) -> np.ndarray:
        hashes = _hash_qgrams(_extract_qgrams(text), self._gram_bytes)
        hashes >>= 64 - self._bits
        return hashes.view(np.int64)


def may_contain(text: bytes, passage: bytes, max_edits: int) -> bool:
    """Return whether ``text`` lacks at most ``max_edits`` disjoint pieces of ``passage``."""
    return (
        sum(passage[i : i + 4] not in text for i in range(0, len(passage), 4))
        <= max_edits
    )


def _concat_with_offsets(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    return b"\0".join(texts), np.cumsum([0, *(len(text) + 1 for text in texts)])


def _extract_qgrams(text: bytes) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))


def _hash_qgrams(qgrams: np.ndarray, width: int) -> np.ndarray:
    hashes = qgrams & np.uint64(256**width - 1)
    hashes *= HASH_MULTIPLIER
    return hashes
