"""Detect and remove documents that contain exact or approximate copies of benchmark items."""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.batches import (
    to_utf8_bytes,
    batch_by_size,
    make_batched_udf,
    sanitized_text,
)
from fleetlife.llm.cgk import KeyStrategy, PassageIndex, calibrate_scheme, window_width
from fleetlife.llm.grams import QGramFilter, Pieces, may_contain
from fleetlife.llm.joins import drop_documents
from fleetlife.operators.frames import union_all
from fleetlife.storage import write_scratch_table

NON_WORD_BYTES = bytes(range(32)) + string.punctuation.encode()
NON_WORD_TO_SPACE = bytes.maketrans(NON_WORD_BYTES, b" " * len(NON_WORD_BYTES))

# Shorter passages have too few windows for an efficient CGK search, so they use ``Pieces`` instead.
MIN_CGK_BYTES = 72


@dataclass(frozen=True)
class ContaminationConfig:
    """Matching thresholds and target recall for contamination detection.

    Texts are compared as lower-cased UTF-8, with each run of ASCII punctuation and whitespace
    collapsed to one space. An item matches if a substring of a document is within ``edit_rate``
    edits per byte of the item. Items shorter than ``min_item_bytes`` occur by chance and are
    ignored. Lines of at least ``min_line_bytes`` are also matched individually, since other steps
    may have removed the rest of the item. So is the concatenation of the first and last lines,
    which is what remains when the inner lines are removed as boilerplate.

    Exact copies are always found. For copies with the maximum number of random edits, recall is
    about ``target_recall`` or higher. Every reported match is verified by exact edit distance.
    """

    edit_rate: float = 0.125
    target_recall: float = 0.98
    min_item_bytes: int = 24
    min_line_bytes: int = 24
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.min_item_bytes, self.min_line_bytes) < 12:
            raise ValueError("passages must have at least 12 bytes")

    def passages(self, item: str) -> list[bytes]:
        """Return the normalised passages to search for, given one benchmark item."""
        full_text, *lines = normalise_texts(pa.array([item, *item.split("\n")]))
        first_and_last = b" ".join(lines[:1] + lines[1:][-1:]).strip()
        line_passages = {
            line
            for line in [*lines, first_and_last]
            if len(line) >= self.min_line_bytes
        }
        return (
            sorted(line_passages | {full_text})
            if len(full_text) >= self.min_item_bytes
            else []
        )

    def size_class(self, passage_bytes: int) -> int:
        """Bucket a passage by piece width if it is short, otherwise by log2 of its window width."""
        if passage_bytes < MIN_CGK_BYTES:
            return -Pieces.suiting(passage_bytes, self.edit_rate).width
        return window_width(passage_bytes, self.edit_rate).bit_length()

    def keying(self, passages: Sequence[bytes]) -> KeyStrategy:
        """Return the key strategy for ``passages``, which must share a size class."""
        if len(passages[0]) < MIN_CGK_BYTES:
            return Pieces.suiting(len(passages[0]), self.edit_rate)
        return calibrate_scheme(passages, self.edit_rate, self.target_recall, self.seed)


DEFAULT_CONFIG = ContaminationConfig()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = DEFAULT_CONFIG,
    block_bytes: int = 2**21,
) -> DataFrame:
    """Return one row per matching ``doc_id`` and ``item_id``, with the minimum ``edit_distance``.

    ``benchmark`` has a BIGINT ``item_id`` and a ``text``; null, empty and duplicate items are
    allowed. It is indexed in blocks of ``block_bytes``, which limits the data sent to tasks to
    about 50 times that size. The documents are scanned once per block and are never shuffled.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitized_text().alias("text")
    )
    sorted_items = (
        items.distinct().orderBy(F.length("text"), "text", "item_id").toLocalIterator()
    )
    passages = (
        (passage, item_id)
        for item_id, text in sorted_items
        for passage in config.passages(text)
    )
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    block_matches = [
        write_scratch_table(_find_matches(valid_docs, PassageMatcher(block, config)))
        for block in batch_by_size(
            passages, lambda x: len(x[0]), block_bytes, block_bytes
        )
    ]
    matches = (
        union_all(block_matches)
        if block_matches
        else _find_matches(valid_docs.limit(0), PassageMatcher([], config))
    )
    return matches.groupBy("doc_id", "item_id").agg(
        F.min("edit_distance").alias("edit_distance")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return ``docs`` without the documents flagged by ``find_contamination``."""
    return drop_documents(docs, find_contamination(docs, benchmark, config))


def normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lower-case and trim texts, collapsing ASCII punctuation and whitespace to single spaces."""
    normalised = []
    for text in to_utf8_bytes(pc.utf8_lower(texts)):
        symbols = np.frombuffer(text.translate(NON_WORD_TO_SPACE).strip(), np.uint8)
        keep_mask = symbols != ord(" ")
        keep_mask[1:] |= keep_mask[:-1]
        normalised.append(symbols[keep_mask].tobytes())
    return normalised


def substring_edit_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance from ``pattern`` to a ``text`` substring (Myers, 1999)."""
    if pattern in text:
        return 0
    symbol_masks = [0] * 256
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    # ``vp``/``vn`` are bit vectors of the +1/-1 vertical deltas in one column of the DP matrix.
    # ``hp``/``hn`` hold the horizontal deltas, and ``d0`` marks the zero diagonal deltas.
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        xv = symbol_masks[symbol] | vn
        d0 = ((xv & vp) + vp) ^ vp | xv
        hp, hn = vn | ~(d0 | vp), vp & d0
        if hp & high_bit:
            distance += 1
        elif hn & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        vn = (hp << 1) & d0 & full_mask
        vp = (hn << 1 | ~(hp << 1 | d0)) & full_mask
    return min_distance


class PassageMatcher:
    """Matches texts against one block of (passage, item id) pairs.

    Passages in the same size class share an index.
    """

    def __init__(
        self, block: Sequence[tuple[bytes, int | None]], config: ContaminationConfig
    ):
        by_size_class = defaultdict(list)
        for entry in block:
            by_size_class[config.size_class(len(entry[0]))].append(entry)
        self._edit_rate = config.edit_rate
        self._classes = []
        for entries in by_size_class.values():
            passages = [passage for passage, _ in entries]
            index = PassageIndex(passages, config.keying(passages))
            self._classes.append(
                (entries, index, QGramFilter(passages, config.edit_rate))
            )

    def matches(self, texts: Sequence[bytes]) -> Iterator[tuple[int, int | None, int]]:
        """Yield the index in ``texts``, item id and edit distance of each verified match."""
        for entries, index, qgram_filter in self._classes:
            candidates = qgram_filter.plausible(texts, index.candidates(texts)).tolist()
            for (text_idx, passage_idx), rows in groupby(candidates, itemgetter(0, 1)):
                passage, item_id = entries[passage_idx]
                max_edits = int(self._edit_rate * len(passage))
                if len(texts[text_idx]) < len(passage) - max_edits:
                    continue
                windows = _candidate_windows(
                    [position for _, _, position in rows], len(passage), max_edits
                )
                substrings = (texts[text_idx][window] for window in windows)
                filtered = (
                    text for text in substrings if may_contain(text, passage, max_edits)
                )
                distance = min(
                    (substring_edit_distance(passage, text) for text in filtered),
                    default=np.inf,
                )
                if distance <= max_edits:
                    yield text_idx, item_id, distance


def _candidate_windows(
    positions: list[int], length: int, max_edits: int
) -> list[slice]:
    """Return merged slices covering every possible match around the sorted ``positions``."""
    windows = []
    for position in positions:
        start = max(position - length - max_edits, 0)
        if windows and start < windows[-1].stop:
            start = windows.pop().start
        windows.append(slice(start, position + length + max_edits))
    return windows


def _find_matches(docs: DataFrame, matcher: PassageMatcher) -> DataFrame:
    def match_batch(texts: pa.Array) -> pa.Array:
        matches = [[] for _ in range(len(texts))]
        for text_idx, item_id, distance in matcher.matches(normalise_texts(texts)):
            matches[text_idx].append((item_id, distance))
        return pa.array(
            matches, pa.list_(pa.struct({"item_id": "int64", "edit_distance": "int32"}))
        )

    match_udf = make_batched_udf(
        lambda: match_batch, "ARRAY<STRUCT<item_id BIGINT, edit_distance INT>>"
    )
    doc_matches = docs.select("doc_id", match_udf(sanitized_text()).alias("found"))
    return doc_matches.select("doc_id", F.inline("found"))
