"""Queries that run the text operators with production settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2

from tillhouse.llm import (
    decontamination,
    language,
    lines,
    packing,
    quality,
    sharding,
    similarity,
    token_store,
)
from tillhouse.llm.documents import text_or_empty
from tillhouse.llm.tokens import load_vocabulary
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of them. The score is the margin."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    dictionaries = language.train_dictionaries(docs.filter(~held_out))
    prediction = language.predict_language(spark, col("text"), dictionaries)
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id",
        held_out.alias("held_out"),
        col("prediction.lang").alias("lang_pred"),
        col("prediction.margin").alias("score"),
        "prediction.rejected",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the closest match."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    flagged = decontamination.flag_contaminated(docs, benchmark)
    return flagged.select("row.doc_id", "contaminated", "n_items", "closest.*")


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each document's offset and checksum."""
    path = new_scratch_path(spark, "token-store")
    vocabulary = load_vocabulary(spark, TOKENIZER_FILE, EOS_TOKEN_ID)
    token_store.write_store(read_table(spark, sf_dir, "documents"), path, vocabulary)
    return token_store.read_store(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "stored_bytes"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether they are typical of its language and source."""
    return quality.evaluate_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def mixture_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to slots in 40 shards of equal row count, stratified by source."""
    text = text_or_empty()
    digests = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        "source",
    )
    return sharding.assign_shards(
        digests, N_SHARDS, key=["doc_id", "text_crc32", "size"]
    ).select(
        "row.doc_id",
        "row.size",
        "row.text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row.source",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    return similarity.find_similarity_groups(
        read_table(spark, sf_dir, "documents")
    ).select(
        "document.doc_id",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        "n_links",
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and summarize the result per document."""
    docs = read_table(spark, sf_dir, "documents")
    return lines.apply_bitmaps(docs, lines.keep_bitmaps(docs)).select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        sha2(coalesce("kept_text", lit("")), 256).alias("kept_sha256"),
    )


def length_bucket_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bucket, batch and slot of every training sequence in the documents table."""
    return plan_document_batches(read_table(spark, sf_dir, "documents"))


def plan_document_batches(docs: DataFrame) -> DataFrame:
    """Run ``packing.plan_batches`` with the production tokenizer and label each row by doc_id."""
    vocabulary = load_vocabulary(docs.sparkSession, TOKENIZER_FILE, EOS_TOKEN_ID)
    plan = packing.plan_batches(packing.token_counts(docs, vocabulary))
    return plan.select("document.doc_id", *plan.drop("document").columns)
