"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes a session, the previous stage's output, and the data directory. All but the last preserve their input
columns, regardless of name. Null and empty texts are treated as having no words, long texts are not truncated, ties
are broken by ID, and empty input produces empty output. Every result is materialized as Parquet in the cluster's
shared scratch directory, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from churnhouse.llm import credentials, jobs, mixing, packing, simhash, toxicity
from churnhouse.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in `sf_dir` and drop the documents it flags. Does not deduplicate."""
    return toxicity.drop_toxic(
        docs, jobs.train_toxicity_model(docs, sf_dir), jobs.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster. Texts with no words form a single cluster."""
    return simhash.drop_near_duplicates(
        docs, jobs.SHINGLE_WORDS, jobs.MAX_HAMMING_DISTANCE
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets and update `n_chars` to the redacted length. No rows are dropped, and null text stays null."""
    redacted_df = credentials.redact_secrets(
        docs, credentials.find_common_identifiers(docs)
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    was_masked = col("text").contains(credentials.MASK)
    return redacted_df.withColumn(
        "n_chars", when(was_masked, length("text")).otherwise(col("n_chars"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix, emitting each document 0, 1 or 2 times. Null counts as its own source."""
    wrapped_df = docs.select("doc_id", "source", "text", struct("*").alias("row"))
    return mixing.apply_mix(wrapped_df, jobs.plan_standard_mix(docs)).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, including duplicates. Return each chunk with its token `ids` and position."""
    chunks_df = jobs.tokenize_standard_pieces(docs)
    return packing.pack(chunks_df, jobs.SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. `packing.assemble_sequences` builds sequences from the result."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
