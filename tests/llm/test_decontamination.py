"""Tests that benchmark contamination is detected despite edits, with no false positives."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlife.llm import cgk, jobs
from fleetlife.llm.decontamination import (
    ContaminationConfig,
    PassageMatcher,
    drop_contaminated,
    find_contamination,
    substring_edit_distance,
)
from tests.compare import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, column, documents, make_random_text

# Synthetic benchmark items covering a wide range of lengths.
BENCHMARK_ITEMS = [
    make_random_text(f"item {n_words}", n_words) for n_words in (7, 15, 30, 60, 200)
]

short_strings = st.text("abc", max_size=14).map(str.encode)


def benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


@given(short_strings.filter(len), short_strings)
def test_substring_edit_distance_matches_dp_reference(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_byte in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_byte in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_byte != text_byte),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    assert substring_edit_distance(pattern, text) == min(row)


def test_cgk_walks_realign_after_insertion():
    rng = np.random.default_rng(0)
    original, unrelated = (make_random_text(seed).encode()[:200] for seed in (1, 2))
    strings = [original, b"x" + original[:-1], unrelated]
    windows = np.array([list(text + b"\0") for text in strings], np.uint8)
    embeddings = [cgk.Walk.draw(200, rng).embed(windows) for _ in range(25)]
    _, shifted_dist, unrelated_dist = np.median(
        [(e != e[:, :1]).mean(axis=0) for e in embeddings], axis=0
    )
    assert (
        (windows[0] != windows[1]).mean() > 0.8
        and shifted_dist < 0.1
        and unrelated_dist > 0.8
    )


@pytest.mark.parametrize(
    "rule",
    [ContaminationConfig(), ContaminationConfig(edit_rate=0.1, target_recall=0.95)],
)
def test_edited_copies_are_matched_at_target_recall(rule):
    rng = np.random.default_rng(7)
    passages = [make_random_text(i, 12 + i % 40).encode() for i in range(600)]
    matcher = PassageMatcher([(passage, i) for i, passage in enumerate(passages)], rule)
    copies = [
        cgk.apply_random_edits(p, int(rule.edit_rate * len(p)), rng) for p in passages
    ]
    matches = {(text_idx, item_id) for text_idx, item_id, _ in matcher.matches(copies)}
    assert all(text_idx == item_id for text_idx, item_id in matches)
    assert len(matches) >= (rule.target_recall - 0.02) * len(passages)


@pytest.mark.parametrize(
    "rule", [ContaminationConfig(), ContaminationConfig(edit_rate=0.05)]
)
def test_short_passages_reach_target_recall_among_long_passages(rule):
    rng = np.random.default_rng(7)
    passages = [
        make_random_text(i).encode()[: 80 if i < 10 else 400] for i in range(600)
    ]
    matcher = PassageMatcher([(passage, i) for i, passage in enumerate(passages)], rule)
    copies = [
        cgk.apply_random_edits(p, int(rule.edit_rate * 80), rng)
        for p in passages[:10] * 100
    ]
    assert len(list(matcher.matches(copies))) >= (rule.target_recall - 0.02) * len(
        copies
    )


def test_reworded_and_truncated_items_are_matched():
    passages = [make_random_text(i, 25).encode() for i in range(100)]
    matcher = PassageMatcher(
        [(passage, i) for i, passage in enumerate(passages)], ContaminationConfig()
    )
    # Three synthetic variants: two words replaced, two words dropped, and the last 10% truncated.
    words = [passage.split() for passage in passages]
    replaced = [
        b" ".join([*w[:6], b"other", *w[7:17], b"wording", *w[18:]]) for w in words
    ]
    dropped = [b" ".join(w[:6] + w[7:17] + w[18:]) for w in words]
    truncated = [passage[: len(passage) * 9 // 10] for passage in passages]
    for copies in (replaced, dropped, truncated):
        assert {match[:2] for match in matcher.matches(copies)} == {
            (i, i) for i in range(100)
        }


@pytest.mark.parametrize("edit_rate", [0, 0.05, 0.125, 0.25])
def test_edited_short_passages_are_matched_with_full_recall(edit_rate):
    rng = np.random.default_rng(3)
    passages = [make_random_text(i).encode()[: 24 + i % 48] for i in range(480)]
    matcher = PassageMatcher(
        [(passage, i) for i, passage in enumerate(passages)],
        ContaminationConfig(edit_rate),
    )
    copies = [cgk.apply_random_edits(p, int(edit_rate * len(p)), rng) for p in passages]
    for texts in (
        copies,
        [copy[cgk.CONTEXT_BYTES : -cgk.CONTEXT_BYTES] for copy in copies],
    ):
        assert {match[:2] for match in matcher.matches(texts)} == {
            (i, i) for i in range(480)
        }
    assert list(matcher.matches([b""])) == []


def test_exact_copies_are_matched_at_every_offset(monkeypatch):
    passages = [make_random_text(0, 9).encode(), b"a" * 60, b"ab" * 30]
    matcher = PassageMatcher(
        [(passage, i) for i, passage in enumerate(passages)], ContaminationConfig()
    )
    monkeypatch.setattr(cgk, "SCAN_BYTES", 997)
    filler = make_random_text(1).encode()
    for item_id, passage in enumerate(passages):
        texts = [
            filler[:offset] + passage + filler[: offset % 3] for offset in range(100)
        ]
        assert list(matcher.matches(texts)) == [
            (offset, item_id, 0) for offset in range(100)
        ]


@pytest.mark.parametrize("block_bytes", [2**21, 500])
def test_find_contamination_handles_edge_case_documents_and_items(spark, block_bytes):
    two_line_item = f"{make_random_text('first', 20)}\n{make_random_text('second', 20)}"
    texts = [
        BENCHMARK_ITEMS[0],
        f"{make_random_text(1, 50_000)} {BENCHMARK_ITEMS[1].upper().replace(' ', ' *** ')}",
        f"{make_random_text(2)} {BENCHMARK_ITEMS[2][:50]}0{BENCHMARK_ITEMS[2][50:]} {make_random_text(3)} {BENCHMARK_ITEMS[4]} {BENCHMARK_ITEMS[4]}",
        f"{make_random_text(4)} {make_random_text('second', 20)}",
        f"{BENCHMARK_ITEMS[3][:200]} {make_random_text(5)}",
        *EDGE_CASE_TEXTS,
    ]
    items = benchmark(
        spark,
        [
            *BENCHMARK_ITEMS,
            two_line_item,
            BENCHMARK_ITEMS[0],
            None,
            "",
            "one",
            "?!" * 50,
        ],
    )
    docs = documents(spark, texts, item_id=texts, found=texts)
    matches_df = find_contamination(
        docs.union(docs), items.union(items), block_bytes=block_bytes
    )
    assert rows(matches_df) == [
        (0, 0, 0),
        (0, 6, 0),
        (1, 1, 0),
        (2, 2, 1),
        (2, 4, 0),
        (3, 5, 0),
    ]


def test_drop_contaminated_handles_empty_tables(spark):
    docs = documents(spark, [BENCHMARK_ITEMS[1], "clean"])
    assert column(
        drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS)), "text"
    ) == ["clean"]
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 2
    assert (
        drop_contaminated(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )


def test_benchmark_leaks_job_on_sample_data(spark, sample_dir, sample_documents):
    items = pd.read_parquet(f"{sample_dir}/benchmark.parquet").set_index("item_id").text
    expected = [
        sorted(
            item_id for item_id, item in items.items() if item.lower() in text.lower()
        )
        for text in sample_documents.text
    ]
    actual = (
        jobs.benchmark_leaks(spark, sample_dir).toArrow().sort_by("doc_id").to_pydict()
    )
    assert any(expected) and actual["item_ids"] == expected
    assert actual["contaminated"] == list(map(bool, expected))
