"""Text feature hashing for linear models (Weinberger et al., 2009)."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from fleetlife.llm.batches import to_utf8_bytes, split_into_chunks

WHITE_SPACE = regex.compile(rb"\s")
PIECE_BYTES = 2**18
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Stem length varies by word, so the prefix of each of these lengths is treated as a stem.
STEM_BYTES = (4, 6)

# Character shapes preserve punctuation and whitespace and map everything else to a, A or 0.
CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# Shape and repetition are document-level features, so they are upweighted relative to words.
PROFILE_WEIGHT = 10.0


@dataclass(frozen=True)
class TextFeatureHasher:
    """Hash three feature groups into ``2**hash_bits`` columns; colliding features are summed.

    * Binary indicators for each lowercased word and its stems. Stems let a rare inflection share
      weights with other forms of the same word.
    * The square root of the relative frequency of each character-shape bigram.
    * Repetition ratios: the fractions of words that repeat the previous word or an earlier trigram.
    """

    hash_bits: int

    def of_batch(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the sparse feature indices and values for each text."""
        text_pairs = zip(
            to_utf8_bytes(texts), to_utf8_bytes(pc.utf8_lower(texts)), strict=True
        )
        return [self._of_text(text, lowered) for text, lowered in text_pairs]

    def _of_text(self, text: bytes, lowered: bytes) -> tuple[np.ndarray, np.ndarray]:
        words, stems = _word_hashes(lowered)
        terms = _unique_hashes(np.concatenate([words, stems]))
        bigrams, freqs = _shape_bigram_frequencies(text)
        profile_ids = np.concatenate([bigrams, [2**14, 2**14 + 1]]).astype(np.uint64)
        indices = np.concatenate([terms, profile_ids * HASH_MULTIPLIER]) >> (
            64 - self.hash_bits
        )
        values = np.concatenate(
            [np.ones(len(terms)), np.sqrt(freqs), _repetition_ratios(words)]
        )
        values[len(terms) :] *= PROFILE_WEIGHT
        return indices.view(np.int64), values


def _word_hashes(lowered: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes in text order, and the stem hashes."""
    word_hashes, stem_hashes = [], []
    for chunk in split_into_chunks(
        lowered.translate(PUNCTUATION_TO_SPACE), WHITE_SPACE, PIECE_BYTES
    ):
        words = chunk.split()
        word_hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64))
        stem_hashes.append(_stem_hashes(words))
    return np.concatenate(word_hashes), np.concatenate(stem_hashes)


def _stem_hashes(words: list[bytes]) -> np.ndarray:
    """Hash the unique stems, taken as the low bits of each word's little-endian 8-byte prefix."""
    prefixes = _unique_hashes(np.array(words, "S8").view("<u8"))
    stems = [
        prefixes[prefixes >= 256 ** (length - 1)] & (256**length - 1)
        for length in STEM_BYTES
    ]
    return _unique_hashes(np.concatenate(stems)) * HASH_MULTIPLIER


def _shape_bigram_frequencies(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    shape = np.frombuffer(text.translate(CHAR_SHAPE_TABLE), np.uint8).astype(np.uint16)
    counts = np.bincount(shape[:-1] << 7 | shape[1:])
    bigrams = np.flatnonzero(counts > 0)
    return bigrams, counts[bigrams] / max(len(shape) - 1, 1)


def _repetition_ratios(words: np.ndarray) -> tuple[float, float]:
    n_repeated_words = np.count_nonzero(words[1:] == words[:-1])
    trigrams = words[:-2] * 5 + words[1:-1] * 3 + words[2:]
    n_repeated_trigrams = len(trigrams) - len(_unique_hashes(trigrams))
    return n_repeated_words / max(len(words), 1), n_repeated_trigrams / max(
        len(words), 1
    )


def _unique_hashes(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
