"""Span-level deduplication over windows of consecutive sentences (Raffel et al., 2020)."""

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.batches import to_utf8_bytes, make_batched_udf, sanitized_text
from fleetlife.llm.joins import apply_edits, skew_join, text_hash
from fleetlife.storage import write_scratch_table

# Matches a newline, a sentence terminator followed by optional closing quotes or brackets and
# whitespace, or a UTF-8 full-width terminator.
# The leading character class lets the regex engine skip non-matching bytes quickly.
SENTENCE_END = re.compile(
    rb"[\n.!?\xe3\xef]"
    rb"(?:(?<=\n)|(?<=[.!?])[\"')\]]*\s|(?<=\xe3)\x80\x82|(?<=\xef)\xbc[\x81\x9f])\s*"
)

SPAN_FIELDS = [
    ("high", "<i8"),
    ("low", "<i8"),
    ("start", "<i4"),
    ("end", "<i4"),
    ("again", "?"),
]
SPANS_TYPE = "ARRAY<STRUCT<high BIGINT, low BIGINT, start INT, end INT, again BOOLEAN>>"


@dataclass(frozen=True)
class SpanConfig:
    """Sliding window settings: each span covers ``sentences`` sentences, adjusted for length.

    Very short sentences repeat by chance, so a span is extended until it reaches ``min_bytes``.
    Long sentences are distinctive enough, so a span ends early once it reaches ``enough_bytes``.
    """

    sentences: int = 3
    min_bytes: int = 120
    enough_bytes: int = 160

    def spans(self, text: bytes) -> np.ndarray:
        """Return each span's 128-bit hash, byte range and whether it occurs earlier in ``text``."""
        bounds = [len(text) - len(text.lstrip())]
        bounds += (match.end() for match in SENTENCE_END.finditer(text, bounds[0]))
        if bounds[-1] < len(text):
            bounds.append(len(text))
        lowered = text.lower()
        normalized = [
            b" ".join(lowered[start:end].split()) for start, end in pairwise(bounds)
        ]
        joined = memoryview(b" ".join([*normalized, b""]))
        offsets = np.cumsum([0, *(len(sentence) + 1 for sentence in normalized)])

        starts = np.arange(len(normalized))
        min_ends = np.searchsorted(offsets, offsets[:-1] + self.min_bytes)
        max_ends = np.searchsorted(offsets, offsets[:-1] + self.enough_bytes)
        ends = np.maximum(np.minimum(starts + self.sentences, max_ends), min_ends)
        starts = starts[ends <= len(normalized)]
        ends = ends[ends <= len(normalized)]

        ranges = zip(offsets[starts].tolist(), offsets[ends].tolist(), strict=True)
        digests = [xxhash.xxh3_128_digest(joined[start:end]) for start, end in ranges]
        first_seen = {}
        spans = np.empty(len(digests), SPAN_FIELDS)
        spans["high"], spans["low"] = (
            np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
        )
        spans["start"], spans["end"] = np.take(bounds, [starts, ends])
        spans["again"] = [
            first_seen.setdefault(digest, i) < i for i, digest in enumerate(digests)
        ]
        return spans


DEFAULT_CONFIG = SpanConfig()


def remove_repeated_spans(
    docs: DataFrame, config: SpanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Remove sentences covered by a duplicate span from ``text`` and add ``bytes_removed``.

    The first occurrence of a span, ordered by ``doc_id`` and then position, is not a duplicate.
    Spans are compared after lowercasing ASCII letters and collapsing whitespace. Each sentence is
    removed with its trailing whitespace, so a later copy of an entire text becomes empty.

    Null texts, texts shorter than one span and rows with a null ``doc_id`` are returned unchanged.
    Rows that share a ``doc_id`` are not deduplicated against each other, and each row's removals
    apply only to its own text.
    """
    duplicates = find_repeated_spans(docs, config)
    ranges = duplicates.groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.array("start", "end"))
    )
    remove_udf = F.arrow_udf(
        _remove_byte_ranges, "STRUCT<text STRING, bytes_removed BIGINT>"
    ).asNondeterministic()
    return apply_edits(
        docs, ranges, lambda edit: remove_udf(F.make_valid_utf8("text"), edit)
    )


def find_repeated_spans(
    docs: DataFrame, config: SpanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the ``start``/``end`` offsets of each duplicate span."""

    def hash_spans(texts: pa.Array) -> pa.Array:
        per_text = [config.spans(text) for text in to_utf8_bytes(texts)]
        all_spans = np.concatenate(per_text)
        names = all_spans.dtype.names
        structs = pa.StructArray.from_arrays(
            [all_spans[name].copy() for name in names], names
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, per_text)], dtype=np.int32), structs
        )

    spans_col = make_batched_udf(lambda: hash_spans, SPANS_TYPE)(sanitized_text())
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    doc_spans = docs_with_id.select("doc_id", text_hash(), spans_col.alias("spans"))
    spans = write_scratch_table(
        doc_spans.select("doc_id", "text_hash", F.inline("spans"))
    )
    span_counts = spans.groupBy("high", "low").agg(
        F.count("*").alias("occurrences"), F.min("doc_id").alias("first_doc_id")
    )
    duplicate_hashes = write_scratch_table(span_counts.filter(F.col("occurrences") > 1))
    return (
        skew_join(spans, duplicate_hashes, ["high", "low"])
        .filter((F.col("doc_id") > F.col("first_doc_id")) | F.col("again"))
        .select("doc_id", "text_hash", "start", "end")
    )


def _remove_byte_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    cleaned = to_utf8_bytes(texts)
    bytes_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(ranges.is_valid()):
        text = cleaned[row]
        starts, ends = np.sort(
            ranges[row].values.flatten().to_numpy().reshape(-1, 2), axis=0
        ).T
        gaps = zip([0, *ends], [*starts, len(text)], strict=True)
        cleaned[row] = b"".join(text[start:end] for start, end in gaps).decode(
            errors="replace"
        )
        bytes_removed[row] = len(text) - len(cleaned[row].encode())
    return pa.StructArray.from_arrays(
        [pa.array(cleaned, pa.string()), bytes_removed], ["text", "bytes_removed"]
    )
