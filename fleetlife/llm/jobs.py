"""Predefined jobs for a corpus directory. Each applies one operator to a whole table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm import byte_bpe
from fleetlife.llm.decontamination import find_contamination
from fleetlife.llm.embedding_dedup import group_by_embedding
from fleetlife.llm.language import LanguageIdentifier
from fleetlife.llm.line_dedup import remove_boilerplate
from fleetlife.llm.quality import QualityGrader, QualityModel
from fleetlife.llm.sharding import assign_shards
from fleetlife.llm.simhash import group_by_simhash
from fleetlife.llm.span_dedup import remove_repeated_spans
from fleetlife.llm.tables import load_documents, load_table, get_tokenizer_path
from fleetlife.llm.token_counts import count_tokens
from fleetlife.storage import write_scratch_table

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 1024
NUM_SHARDS = 40


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    tokenizer_path = get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    counts = count_tokens(load_documents(spark, data_dir), tokenizer_path)
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the SHA-256 of its token ids and decoded bytes."""
    ranks_path = get_tokenizer_path(RANK_FILE, tokenizer_dir)
    round_tripped = byte_bpe.round_trip(load_documents(spark, data_dir), ranks_path)
    token_ids_str = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return round_tripped.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(token_ids_str, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = LanguageIdentifier().fit(
        load_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = model.transform(load_documents(spark, data_dir))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    return group_by_simhash(load_documents(spark, data_dir)).withColumns(
        {
            "fingerprint": F.lower(F.lpad(F.hex("fingerprint"), 16, "0")),
            "kept": F.col("doc_id") == F.col("component_id"),
        }
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a three-grade model on ``labels``: 0 is toxic, 1 is non-toxic low quality, 2 is clean.

    Each abusive word lowers the score further, so toxic text needs the grade with no lower bound.
    Labels whose grade cannot be determined because of nulls are ignored.
    """
    quality, toxic = F.col("quality"), F.col("toxic")
    grade = F.when(toxic == 1, 0).when(toxic == 0, 1 + quality)
    ratings = load_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return QualityGrader(ratings).fit(load_documents(spark, data_dir))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and ``kept`` flag."""
    graded = fit_quality_model(spark, data_dir).transform(
        load_documents(spark, data_dir)
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item ids and minimum edit distance."""
    matches = find_contamination(
        load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    matches_per_doc = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.min("edit_distance").alias("edit_distance"),
    )
    doc_ids = load_table(spark, data_dir, "documents").select("doc_id")
    return doc_ids.join(matches_per_doc, "doc_id", "left").select(
        "doc_id",
        F.col("edit_distance").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "edit_distance",
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count at cosine similarity >= 0.9, and its group."""
    return group_by_embedding(load_table(spark, data_dir, "embeddings"))


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, by language, source and id."""
    text = F.coalesce("text", F.lit(""))
    doc_metadata = write_scratch_table(
        load_table(spark, data_dir, "documents").select(
            "doc_id",
            "lang",
            "source",
            (F.octet_length(text).cast("bigint") + 16).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        )
    )
    dimensions = ["lang", "source", "doc_id"]
    assignments = assign_shards(
        doc_metadata, "size", dimensions, NUM_SHARDS, together="text_hash"
    )
    return doc_metadata.join(assignments, "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


LINE_DEDUP_SQL = """
WITH lines AS (
    SELECT doc_id, source, line_nr, line,
        trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13) || chr(160)) AS content
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split (line, line_nr)
), boilerplate AS (
    SELECT content FROM lines WHERE content <> '' GROUP BY content
    HAVING count(DISTINCT [source]) >= 10
), rebuilt AS (
    SELECT doc_id, count(b.content) AS lines_removed, coalesce(
        string_agg(line, chr(10) ORDER BY line_nr) FILTER (b.content IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate b ON lines.content = b.content GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(lines_removed, 0) AS lines_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    cleaned = remove_boilerplate(load_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "lines_removed")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen sentence spans from each document."""
    cleaned = remove_repeated_spans(load_documents(spark, data_dir))
    had_repeats = (F.col("bytes_removed") > 0).alias("had_repeats")
    return cleaned.select("doc_id", "text", "bytes_removed", had_repeats)
