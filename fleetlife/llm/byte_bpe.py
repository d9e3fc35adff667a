"""Byte-level byte-pair encoding and decoding with a local tiktoken rank file."""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.batches import (
    make_batched_udf,
    to_list_array,
    split_into_chunks,
    sanitized_text,
    with_struct_fields,
)

# Pre-tokenization pattern of the 50k byte-level vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Safe chunk boundaries: no SPLIT_PATTERN match or lookahead crosses these positions.
SAFE_BOUNDARY = regex.compile(
    r"(?<=\S)(?=\s)|(?<=[\p{L}\p{N}])(?=\p{P})|(?<=\p{L})(?=[0-9])"
)

# A long whitespace match of SPLIT_PATTERN. Very long runs overflow tiktoken's regex engine.
LONG_WHITESPACE = regex.compile(r"(?<!\s)(\s{1024,})(?!\S)")

CHUNK_CHARS = 2**16


def encode(
    docs: DataFrame, rank_file: str, piece_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Add ``token_ids``, the full text encoded without special tokens (empty for null text).

    ``rank_file`` only needs to exist on the driver. Long texts are encoded in chunks of about
    ``piece_chars`` characters, which does not change the ids.
    """
    rank_bytes = Path(rank_file).read_bytes()
    encode_udf = make_batched_udf(
        lambda: BpeCodec(rank_bytes, piece_chars).encode_batch, "ARRAY<INT>"
    )
    return docs.withColumn("token_ids", encode_udf(sanitized_text()))


def decode(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the raw bytes of ``token_ids``, which may end mid-character.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    rank_bytes = Path(rank_file).read_bytes()
    decode_udf = make_batched_udf(lambda: BpeCodec(rank_bytes).decode_batch, "BINARY")
    return encoded_df.withColumn("decoded", decode_udf(F.col("token_ids")))


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode in a single UDF, using one Python worker per task instead of two."""
    rank_bytes = Path(rank_file).read_bytes()
    schema = "STRUCT<token_ids ARRAY<INT>, decoded BINARY>"
    return with_struct_fields(
        docs,
        make_batched_udf(lambda: BpeCodec(rank_bytes).round_trip_batch, schema)(
            sanitized_text()
        ),
    )


class BpeCodec:
    """BPE encoder and decoder built from a rank file with a base64 token and its id on each line."""

    def __init__(self, rank_bytes: bytes, piece_chars: int = CHUNK_CHARS):
        fields = rank_bytes.split()
        self._ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        self._piece_chars = piece_chars
        self._by_pattern = self._encoding(SPLIT_PATTERN)
        self._unsplit = None

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate(list(self._encode_pieces(text)))

    def decode(self, ids: list[int]) -> bytes | None:
        try:
            return self._by_pattern.decode_bytes(ids)
        except (KeyError, OverflowError):
            return None

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        return to_list_array(
            [self.encode(text) for text in texts.to_pylist()], np.int32
        )

    def decode_batch(self, id_lists: pa.ListArray) -> pa.Array:
        rows = (row.values for row in id_lists)
        decoded = [
            (
                None
                if ids is None or ids.null_count
                else self.decode(ids.to_numpy().tolist())
            )
            for ids in rows
        ]
        return pa.array(decoded, pa.binary())

    def round_trip_batch(self, texts: pa.Array) -> pa.Array:
        ids = self.encode_batch(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode_batch(ids)], ["token_ids", "decoded"]
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def _encode_pieces(self, text: str) -> Iterator[np.ndarray]:
        for chunk in split_into_chunks(text, SAFE_BOUNDARY, self._piece_chars):
            parts = (
                LONG_WHITESPACE.split(chunk)
                if len(chunk) > 2 * CHUNK_CHARS
                else [chunk]
            )
            if len(parts) > 1 and self._unsplit is None:
                self._unsplit = self._encoding(r"[\s\S]+")
            for index, part in enumerate(parts):
                encoding = self._unsplit if index % 2 else self._by_pattern
                yield encoding.encode_to_numpy(part, disallowed_special=())
