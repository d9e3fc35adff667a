"""Tests for removing boilerplate lines and repeated sentence spans."""

import re

import duckdb
import pytest
from pyspark.sql import functions as F

from fleetlife.llm import jobs, joins, line_dedup
from fleetlife.llm.line_dedup import remove_boilerplate
from fleetlife.llm.span_dedup import SpanConfig, remove_repeated_spans
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, column, documents, make_random_text

PAGES = [
    ("a", "Menu\nfirst\n\nOurs\nMenu"),
    ("a", "Ours\nsecond\nOurs\n"),
    ("b", "  Menu \r\n\nOurs"),
    (None, "Menu"),
    (None, "Rare\n\n"),
    ("c", None),
    ("d", ""),
    ("e", "menu\nRare"),
]


@pytest.fixture
def pages(spark):
    sites, texts = map(list, zip(*PAGES, strict=True))
    return documents(spark, texts, host=sites, line=texts, lines_removed=texts)


@pytest.fixture(
    params=[line_dedup.MAX_BROADCAST_LINES, -1], ids=["broadcast", "joined"]
)
def either_route(request, monkeypatch):
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_LINES", request.param)


def test_removes_only_lines_on_at_least_min_sites(pages, either_route):
    cleaned_df = remove_boilerplate(pages, site="host", min_sites=3)
    expected_changes = {0: ("first\n\nOurs", 2), 2: ("\nOurs", 1), 3: ("", 1)}
    expected = [
        (i, *expected_changes.get(i, (text, 0))) for i, (_, text) in enumerate(PAGES)
    ]
    assert cleaned_df.columns == pages.columns
    assert rows(cleaned_df, "doc_id", "text", "lines_removed") == expected


def test_keep_first_preserves_lines_in_first_document(pages, either_route):
    null_id_df = pages.filter("doc_id = 3").withColumn("doc_id", F.lit(None))
    cleaned_df = remove_boilerplate(
        pages.union(pages).union(null_id_df), "host", 3, keep_first=True
    )
    assert column(cleaned_df, "lines_removed") == [0] * 4 + [1] * 4 + [0] * 9


def test_line_dedup_cleans_texts_sharing_an_id_independently(spark, either_route):
    texts = ["Menu\nold", "new\nMenu", None, "Menu"]
    docs = documents(
        spark, texts, doc_id=[1, 1, 1, 2], source=list("aaab"), nr=[0, 1, 2, 3]
    )
    cleaned_df = remove_boilerplate(docs, min_sites=2)
    assert column(cleaned_df, "text", key="nr") == ["old", "new", None, ""]
    assert column(cleaned_df, "lines_removed", key="nr") == [1, 1, 0, 1]


def test_text_without_boilerplate_is_unchanged(pages, either_route):
    assert column(remove_boilerplate(pages, "host"), "text") == [
        text for _, text in PAGES
    ]


def test_small_boilerplate_set_is_removed_without_shuffle(pages, capsys):
    remove_boilerplate(pages, site="host", min_sites=3).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_site_counts_are_exact_near_threshold_and_approximate_far_above(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 10)
    line_hash_col = F.explode(F.lit([*range(1990, 2010), 6000])).alias("line_hash")
    lines_df = spark.range(6000).select(F.col("id").alias("site_hash"), line_hash_col)
    lines_df = lines_df.filter("site_hash < line_hash").withColumn(
        "doc_id", F.col("site_hash")
    )
    flagged_df = line_dedup.flag_boilerplate_lines(
        lines_df.union(lines_df), min_sites=2000
    )
    *near_threshold, (_, estimate, is_boilerplate) = rows(
        flagged_df, "line_hash", "sites", "is_boilerplate"
    )
    assert near_threshold == [
        (n_sites, n_sites, n_sites >= 2000) for n_sites in range(1990, 2010)
    ]
    assert is_boilerplate and estimate != 6000 == pytest.approx(estimate, 0.1)


def test_line_dedup_handles_document_with_many_lines(spark, either_route):
    unique_lines = [f"line {i}" for i in range(50_000)]
    docs = documents(spark, ["\nMenu\n".join(unique_lines), "Menu"], source=["a", "b"])
    assert column(remove_boilerplate(docs, min_sites=2), "text") == [
        "\n".join(unique_lines),
        "",
    ]


def test_line_dedup_job_matches_reference_sql_on_sample_data(
    spark, sample_dir, either_route
):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(jobs.LINE_DEDUP_SQL).to_arrow_table()
    assert max(expected["lines_removed"].to_pylist()) > 0
    assert_same_rows(jobs.line_dedup(spark, sample_dir), expected)


def remove_repeats_sequentially(texts, config):
    """Deduplicate spans in one sequential pass over the corpus, as a reference implementation."""
    seen, cleaned_texts = set(), []
    for text in texts:
        body = (text or "").lstrip(" \t\r\n\x0b\x0c")
        sentences = re.findall(r"(?as).*?(?:\n|[.!?][\"')\]]*\s|[。！？])\s*|.+", body)
        duplicate_indices = set()
        for start in range(len(sentences)):
            span = b""
            for count, sentence in enumerate(
                sentences[start : start + config.enough_bytes], 1
            ):
                span += b" ".join(sentence.encode().lower().split()) + b" "
                is_long_enough = (
                    count >= config.sentences or len(span) >= config.enough_bytes
                )
                if is_long_enough and len(span) >= config.min_bytes:
                    duplicate_indices.update(
                        range(start, start + count) if span in seen else ()
                    )
                    seen.add(span)
                    break
        cleaned_body = "".join(
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        )
        cleaned_texts.append(text and text.removesuffix(body) + cleaned_body)
    return cleaned_texts


def test_removes_later_occurrences_of_three_sentence_spans(spark):
    texts = [
        "A. B. C. D. E.",
        "X! b.  c.\nd. Y?",
        "C. D. Z.",
        "P. Q. R. P. Q. R.",
        "A. B. C.",
    ]
    docs = documents(
        spark, texts, doc_id=[1, 2, 3, 4, None], start=texts, bytes_removed=texts
    )
    cleaned_df = remove_repeated_spans(docs, SpanConfig(min_bytes=1))
    assert column(cleaned_df, "text") == [
        texts[0],
        "X! Y?",
        texts[2],
        "P. Q. R. ",
        texts[4],
    ]
    assert column(cleaned_df, "bytes_removed") == [0, 10, 0, 8, 0]


def test_span_dedup_cleans_texts_sharing_an_id_independently(spark):
    texts = ["A. B. C.", "A. B. C. X.", "Déjà vu. Y. Z."]
    docs = documents(spark, texts, doc_id=[1, 2, 2], nr=[0, 1, 2], text_hash=texts)
    cleaned_df = remove_repeated_spans(docs, SpanConfig(min_bytes=1))
    assert column(cleaned_df, "text", key="nr") == [texts[0], "X.", texts[2]]
    assert column(cleaned_df, "text_hash", key="nr") == texts


def test_span_dedup_handles_edge_case_long_and_heavily_duplicated_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 20)
    passage = make_random_text("shared", 56)
    long_sentence = make_random_text("long", 40).replace(".", "")
    passage_texts = [
        f"{make_random_text(i, 21)} {passage} {make_random_text(i + 50)}"
        for i in range(30)
    ]
    sentence_texts = [f"{i}. No. Yes. No. {i}. {long_sentence}. {i}" for i in range(2)]
    texts = [
        *EDGE_CASE_TEXTS,
        *passage_texts,
        *sentence_texts,
        f"{make_random_text('own', 40_000)} {passage}",
        passage_texts[0],
    ]
    docs = documents(spark, texts)
    cleaned_texts = column(remove_repeated_spans(docs.union(docs)), "text")
    assert (
        cleaned_texts[::2]
        == cleaned_texts[1::2]
        == remove_repeats_sequentially(texts, SpanConfig())
    )
    assert sum(passage in (text or "") for text in cleaned_texts[::2]) == 1
    assert (cleaned_texts[-5], cleaned_texts[-1]) == ("1. No. Yes. No. 1. 1", "")


def test_substring_dedup_job_on_sample_data(spark, sample_dir, sample_documents):
    expected = remove_repeats_sequentially(sample_documents.text, SpanConfig())
    assert column(jobs.substring_dedup(spark, sample_dir), "text") == expected


def test_line_and_span_dedup_handle_empty_tables(spark, either_route):
    empty_df = documents(spark, [], source=[])
    assert (
        remove_boilerplate(empty_df).collect()
        == remove_repeated_spans(empty_df).collect()
        == []
    )
