"""Tests that token counts and byte-level BPE match the reference libraries on unchunked text."""

import base64
import hashlib
from functools import cache
from pathlib import Path

import pytest
import regex
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetlife.llm import byte_bpe, jobs, token_counts
from fleetlife.llm.batches import split_into_chunks
from fleetlife.llm.tables import get_tokenizer_path
from tests.compare import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, column, documents, make_random_text

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
TEXTS = [*EDGE_CASE_TEXTS, make_random_text(1, 40_000), "x" * 3_000]
FRAGMENTS = [*"ab1 .'\n\t_é漢，▁ \x1ć", "  ", "'s", "'ll", "the", "<|endoftext|>"]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@cache
def library_encoder(name):
    path = get_tokenizer_path(name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding(name, **options).encode_ordinary


@pytest.mark.parametrize("name", TOKENIZERS)
def test_token_counts_are_independent_of_chunking_and_batching(spark, name):
    docs = documents(spark, TEXTS, n_tokens=["stale"] * len(TEXTS))
    counts_df = token_counts.count_tokens(
        docs, get_tokenizer_path(name), piece_chars=7, batch_bytes=999
    )
    full_texts = [text or "" for text in TEXTS]
    expected = [
        (i, len(t.encode()), len(library_encoder(name)(t)))
        for i, t in enumerate(full_texts)
    ]
    assert rows(counts_df, "doc_id", "n_bytes", "n_tokens") == expected


@pytest.mark.parametrize("name", TOKENIZERS)
def test_safe_boundary_preserves_tokens_for_every_tokenizer(name):
    path = Path(get_tokenizer_path(name))
    encoder = token_counts.ENCODERS[path.suffix](path.read_bytes())
    boundary = regex.compile(
        token_counts.find_safe_boundary(encoder.ids, encoder.special_strings)
    )
    assert len(list(split_into_chunks("many plain words", boundary, 1))) == 3

    @settings(max_examples=500, deadline=None)
    @given(edge_case_texts)
    def check(text):
        chunked_ids = [
            token
            for chunk in split_into_chunks(text, boundary, 1)
            for token in encoder.ids(chunk)
        ]
        assert chunked_ids == library_encoder(name)(text)

    check()


def test_unsupported_tokenizer_format_raises(spark, rank_file):
    with pytest.raises(ValueError, match=".json or .model"):
        token_counts.count_tokens(documents(spark, []), rank_file)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_bpe_encoding_matches_tiktoken_and_round_trips(spark, name):
    docs = documents(spark, TEXTS, token_ids=["stale"] * len(TEXTS))
    encoded_df = byte_bpe.encode(docs, get_tokenizer_path(name), piece_chars=50)
    actual = (
        byte_bpe.decode(encoded_df, get_tokenizer_path(name))
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert actual["token_ids"] == [library_encoder(name)(text or "") for text in TEXTS]
    assert actual["decoded"] == [(text or "").encode() for text in TEXTS]


def test_splitting_at_every_safe_boundary_preserves_token_ids(rank_file):
    codec = byte_bpe.BpeCodec(Path(rank_file).read_bytes(), piece_chars=1)

    @settings(max_examples=1000, deadline=None)
    @given(edge_case_texts)
    def check(text):
        assert codec.encode(text).tolist() == library_encoder(jobs.RANK_FILE)(text)

    check()


def test_encodes_very_long_whitespace_runs(rank_file):
    codec = byte_bpe.BpeCodec(Path(rank_file).read_bytes())
    for text in (
        "a" + "\n" * 200_001 + "b",
        "a" + " \n" * 100_000 + " b",
        "\n" * 200_001,
    ):
        assert codec.encode(text).tolist() == library_encoder(jobs.RANK_FILE)(text)
    too_long_for_tiktoken = "a" + " " * 1_500_000 + "b"
    assert (
        codec.decode(codec.encode(too_long_for_tiktoken).tolist())
        == too_long_for_tiktoken.encode()
    )


def test_decode_returns_raw_bytes_or_null(spark, rank_file):
    partial_char_ids = library_encoder(jobs.RANK_FILE)("漢")[:1]
    token_id_lists = [partial_char_ids, [], None, [1, None], [50_256], [-1]]
    encoded_df = spark.createDataFrame(
        enumerate(token_id_lists), "doc_id BIGINT, token_ids ARRAY<INT>"
    )
    assert column(byte_bpe.decode(encoded_df, rank_file), "decoded") == [
        b"\xe6",
        b"",
        *[None] * 4,
    ]


def test_tokenization_handles_empty_tables(spark, rank_file):
    empty_df = documents(spark, [])
    assert (
        token_counts.count_tokens(empty_df, get_tokenizer_path(TOKENIZERS[0])).collect()
        == []
    )
    assert (
        byte_bpe.decode(byte_bpe.encode(empty_df, rank_file), rank_file).collect() == []
    )


def test_token_counts_job_on_sample_data(spark, sample_dir, sample_documents):
    counts = sample_documents.text.map(library_encoder(jobs.TOKENIZER_FILE)).map(len)
    sizes = sample_documents.text.str.encode("utf-8").map(len)
    expected = list(zip(counts.index, sizes, counts, counts > 1024, strict=True))
    assert rows(jobs.token_counts(spark, sample_dir)) == expected


def test_bpe_round_trip_job_on_sample_data(spark, sample_dir, sample_documents):
    def compute_count_and_digests(text):
        ids = library_encoder(jobs.RANK_FILE)(text)
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), text)
        )
        return len(ids), *digests

    expected = [
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in sample_documents.text.items()
    ]
    assert rows(jobs.bpe_round_trip(spark, sample_dir)) == expected
