"""Predefined corpus jobs. Each takes a Spark session and a data directory and returns a compact per-row report.

The directory contains `documents.parquet`, `labels.parquet` and `embeddings.parquet`. To get texts, spans and files
rather than their digests, call the underlying operators directly.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from churnhouse.llm import (
    credentials,
    impacts,
    licenses,
    mixing,
    neighbours,
    packing,
    repeats,
    sharding,
    simhash,
    tokens,
    toxicity,
)
from churnhouse.llm.frames import doc_id, text_or_empty
from churnhouse.sources.extracts import table_path

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MIN_REPEAT_BYTES = 50
TOXICITY_THRESHOLD = 0.5
NUM_SHARDS = 8
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
SEQUENCE_TOKENS = 2048
QUERY_SAMPLE_INTERVAL = 50
TOP_K = 5
QUANTIZATION_SCALE = 256


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus word count, with cyclic source weights 3, 1 and 2 and at most two epochs."""
    return mixing.plan_mix(
        docs,
        mixing.cyclic_weights(SOURCE_WEIGHTS),
        volume=MIX_VOLUME,
        max_epochs=MAX_EPOCHS,
    )


def tokenize_standard_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with the 49k word vocabulary in `TOKENIZER_DIR`, split into pieces that fit a sequence."""
    return tokens.tokenize_into_pieces(
        docs, TOKENIZER_FILE, SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT, by_word=True
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, holding out a fixed 20% of documents for evaluation."""
    labels = docs.sparkSession.read.parquet(table_path(data_dir, "labels"))
    return toxicity.fit_toxicity(docs, labels.filter(~_is_held_out()))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and the minimum id in its near-duplicate group.

    Groups are the connected components formed by linking fingerprints within a Hamming distance of 2.
    """
    groups = simhash.group_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_standard_pieces(read_documents(spark, data_dir))
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours by cosine similarity for each vector whose id is a multiple of 50."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return neighbours.nearest_neighbours(
        neighbours.build_index(vectors), vectors.filter(_is_query()), TOP_K
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top five neighbours by quantised inner product for each vector whose id is a multiple of 50."""
    quantized = impacts.quantize(
        spark.read.parquet(table_path(data_dir, "embeddings")), QUANTIZATION_SCALE
    )
    return impacts.search_top_k(
        impacts.build_index(quantized), quantized.filter(_is_query()), TOP_K
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score, predicted label and offending sentence spans."""
    docs = read_documents(spark, data_dir)
    return toxicity.score_toxicity(
        docs, train_toxicity_model(docs, data_dir), TOXICITY_THRESHOLD
    ).select(
        doc_id(),
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        _format_spans(col("offending")).alias("spans"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact base notice positions, all matched labels and the best similarity score."""
    base_phrases = [notice.phrase for notice in licenses.BASE_NOTICES]
    base_matches = F.filter(
        "notices", lambda notice: (notice.edits == 0) & notice.phrase.isin(base_phrases)
    )
    similarities = transform(
        "notices", lambda notice: 1 - notice.edits / length(notice.phrase)
    )
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        doc_id(),
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        _format_labels(base_matches).alias("base_labels"),
        _format_labels(col("notices")).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        _format_spans(col("notices"), "label").alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per known secret pattern, a digest of those spans, and all detected spans."""
    docs = read_documents(spark, data_dir)
    pattern_matches = F.filter(
        "secrets", lambda secret: secret.kind.isin(*credentials.SECRET_PATTERNS)
    )
    return credentials.scan_secrets(
        docs, credentials.find_common_identifiers(docs)
    ).select(
        doc_id(),
        *(
            expr(f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}")
            for kind in credentials.SECRET_PATTERNS
        ),
        sha2(_format_spans(pattern_matches, "kind"), 256).alias("base_sha256"),
        _format_spans(col("secrets"), "kind").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return per-document counts and a digest of the remainder."""
    removed_bytes = expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return repeats.remove_repeats(
        read_documents(spark, data_dir), MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        (length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its contribution to the standard mix, in words."""
    plan = plan_standard_mix(read_documents(spark, data_dir))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in one of eight size-balanced shards and a checksum of its text.

    The `law` column names the sharding strategy: balancing by bytes. Adding a shard moves every boundary, so
    `grown_shard` is always null.
    """
    docs = read_documents(spark, data_dir).withColumn(
        "text_crc32", crc32(text_or_empty().cast("binary"))
    )
    return sharding.assign_shards(docs, NUM_SHARDS).select(
        doc_id(),
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _is_held_out() -> Column:
    return crc32(doc_id().cast("string").cast("binary")) % 5 == 0


def _is_query() -> Column:
    return col("vec_id") % QUERY_SAMPLE_INTERVAL == 0


def _format_labels(notices: Column) -> Column:
    return array_join(array_sort(array_distinct(notices["label"])), ",")


def _format_spans(spans: Column, *prefix_fields: str) -> Column:
    fields = (*prefix_fields, "start", "end")
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
