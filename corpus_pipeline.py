"""Convert raw documents to token IDs: filter, clean, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing
the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
Null and empty texts are processed like any other text, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm import byte_bpe
from fleetlife.llm.batches import apply_preserving_columns
from fleetlife.llm.decontamination import drop_contaminated
from fleetlife.llm.jobs import RANK_FILE, fit_quality_model
from fleetlife.llm.line_dedup import remove_boilerplate
from fleetlife.llm.simhash import drop_near_duplicates
from fleetlife.llm.tables import load_documents, load_table, get_tokenizer_path
from fleetlife.session import build_session
from fleetlife.storage import resolve_output_dir, write_table


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as more likely to be clean prose than junk or toxic content."""
    model = fit_quality_model(spark, sf_dir)
    return apply_preserving_columns(
        docs, lambda df: model.transform(df).filter("kept"), ["text"]
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more sources, except from the first document containing them.

    This retains one copy of widely mirrored text. Documents with no content left after line
    removal are dropped, and ``n_chars`` is recomputed for the rest.
    """

    def clean_documents(df: DataFrame) -> DataFrame:
        has_content = (F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")
        return remove_boilerplate(df, keep_first=True).filter(has_content)

    cleaned_df = apply_preserving_columns(
        docs, clean_documents, ["doc_id", "text", "source"]
    )
    if "n_chars" in docs.columns:
        return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))
    return cleaned_df


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near-exact match of a benchmark item."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and whether decoding restores its text."""
    return byte_bpe.round_trip(docs, get_tokenizer_path(RANK_FILE)).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("quality_classifier", select_by_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet as the next stage's input."""
    output_dir = resolve_output_dir(spark, output, "corpus")
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
