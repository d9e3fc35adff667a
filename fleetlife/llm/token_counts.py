"""Per-document token counts, computed without storing the tokens."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.batches import (
    BatchFunction,
    batch_by_size,
    make_batched_udf,
    split_into_chunks,
    sanitized_text,
)

# Candidate chunk boundaries, most frequent first. Which ones are safe depends on the tokenizer.
BOUNDARY_PATTERNS = (
    # Word boundaries of byte-level tokenizers: before whitespace, punctuation or a digit.
    r"(?<=\S)(?=[ \t\r\n])|(?<=[\p{L}\p{N}])(?=\p{P})|(?<=\p{L})(?=[0-9])",
    # Before the single space between two words.
    r"(?<=[\p{L}\p{N}])(?= [\p{L}\p{N}])",
    # Consume that space, for tokenizers that add a prefix space to every input.
    r"(?<=[\p{L}\p{N}]) (?=[\p{L}\p{N}])",
    # Fallback that never matches, so the text is not split.
    r"(?!)",
)

PROBE_TEXT = (
    "It's one of the 12 best, isn't it?\n\nIn the U.S. (and in New York) mp3 files cost $1,000.50;"
    "\r\n  if x_1 == y.z:\n\treturn  'ok' \nDéjà vu à 9 h. 你好，世界。 Привет, мир! "
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    piece_chars: int = 2**14,
    batch_bytes: int = 2**17,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the full length of each text in UTF-8 bytes and in tokens.

    ``tokenizer_file`` is a ``tokenizers`` ``.json`` or SentencePiece ``.model`` file and only needs
    to exist on the driver. No BOS, EOS or padding tokens are added and nothing is truncated.
    Special tokens inside a text follow the tokenizer's default handling. Null and empty texts have
    0 bytes and 0 tokens.

    Texts are split into chunks of about ``piece_chars`` at boundaries that preserve tokenization,
    and the chunks are encoded in batches of ``batch_bytes``, so neither size affects the result.
    """
    path = Path(tokenizer_file)
    if path.suffix not in ENCODERS:
        raise ValueError(f"expected a .json or .model tokenizer, not {tokenizer_file}")
    encoder_cls = ENCODERS[path.suffix]
    tokenizer_bytes = path.read_bytes()

    def make_token_counter() -> BatchFunction:
        encoder = encoder_cls(tokenizer_bytes)
        boundary = regex.compile(
            find_safe_boundary(encoder.ids, encoder.special_strings)
        )

        def count_batch(texts: pa.Array) -> pa.Array:
            indexed_chunks = (
                (row, chunk)
                for row, text in enumerate(texts.to_pylist())
                for chunk in split_into_chunks(text, boundary, piece_chars)
            )
            counts = np.zeros(len(texts), np.int64)
            for batch in batch_by_size(
                indexed_chunks, lambda x: len(x[1].encode()), batch_bytes
            ):
                rows, chunks = map(list, zip(*batch, strict=True))
                np.add.at(counts, rows, encoder.lengths(chunks))
            return pa.array(counts)

        return count_batch

    return docs.withColumns(
        {
            "n_bytes": F.zeroifnull(F.octet_length("text")).cast("bigint"),
            "n_tokens": make_batched_udf(make_token_counter, "BIGINT")(
                sanitized_text()
            ),
        }
    )


def find_safe_boundary(
    encode: Callable[[str], list[int]], special_tokens: list[str]
) -> str:
    """Return the first of ``BOUNDARY_PATTERNS`` whose splits preserve a probe text's tokens."""
    probe = PROBE_TEXT + " and ".join(special_tokens) + " end"

    def is_safe(pattern: str) -> bool:
        chunks = split_into_chunks(probe, regex.compile(pattern), 1)
        return [token for chunk in chunks for token in encode(chunk)] == encode(probe)

    return next(filter(is_safe, BOUNDARY_PATTERNS))


class JsonEncoder:
    """Wrapper around a Hugging Face ``tokenizers`` tokenizer."""

    def __init__(self, tokenizer_bytes: bytes):
        # Avoid oversubscription, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.special_strings = [token.content for token in added_tokens]

    def ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


class SentencePieceEncoder:
    """Wrapper around a ``sentencepiece`` tokenizer."""

    def __init__(self, tokenizer_bytes: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(
            model_proto=tokenizer_bytes
        )
        self.special_strings = []

    def ids(self, text: str) -> list[int]:
        return self._processor.encode(text)

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self._processor.encode(texts, num_threads=1)))


ENCODERS = {".json": JsonEncoder, ".model": SentencePieceEncoder}
