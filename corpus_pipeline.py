"""Pipeline that turns raw documents into a training batch plan.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and its
output is materialized as Parquet before the next stage reads it. Every stage except the last
preserves the columns of ``docs``. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm import decontamination, language, lines, queries, similarity
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents, then drop documents with no confident language match.

    Documents whose text is null or has no letters are dropped. Unlabelled documents can be kept.
    """
    return language.drop_unidentified(docs, language.train_dictionaries(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines found in ten or more documents. Rows are kept even if their text ends up empty."""
    return lines.drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest doc_id."""
    return similarity.drop_near_duplicates(docs)


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage from the ``benchmark`` table. Empty ones are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into batches, one row per sequence. Empty text yields only the EOS token."""
    return queries.plan_document_batches(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlaps),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the batch plan."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
