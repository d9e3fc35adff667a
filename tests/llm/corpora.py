"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

# Null, empty, whitespace-only, duplicate and non-Latin texts, and texts with special characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "two WORDS",
    "Two words",
    "It's 12:30, isn't it?\r\n\r\n   Indented  line \n",
    "İstanbul ẞ ÀÉÎ no break   \x85 \x1c zero\x00byte",
    "你好，世界。再见！" * 40,
    "👩‍🔧 é ﻿ ▁ ▁x",
    "before<|endoftext|>after <|startoftext|> <s> </s> <unk>",
    "12345 67.89 !!!",
]


def make_random_text(seed, num_words=80, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate random text with eight words per sentence."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 8 == 7) for i, word in enumerate(words))


def documents(spark, texts, **columns):
    """Create a multi-partition DataFrame of ``texts``, with IDs from 0 unless ``doc_id`` is given."""
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    extra_cols = {
        name: values or pa.array([], pa.string()) for name, values in columns.items()
    }
    table = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_cols}
    )
    return spark.createDataFrame(table).coalesce(3)


def column(df, name, key="doc_id"):
    """Collect the values of one column, sorted by ``key``."""
    return (
        df.select(*dict.fromkeys([key, name])).toArrow().sort_by(key)[name].to_pylist()
    )


def find_connected_components(ids, edges):
    """Return the smallest ID reachable from each of ``ids``, using label propagation."""
    labels = {node: node for node in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [labels[node] for node in ids]
