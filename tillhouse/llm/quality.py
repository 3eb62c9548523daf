"""Document quality filtering: two fixed rules, followed by robust outlier detection per cohort.

Text statistics vary by language and source, so their distribution is estimated separately for each
such cohort. The estimate is robust to low-quality documents if they are under half of the cohort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.llm.outliers import RobustFit, chi_square_quantile
from tillhouse.llm.text_statistics import text_statistics
from tillhouse.operators.joins import Lookup
from tillhouse.sources.scratch import materialize

# Maps each feature expression to its standard deviation floor, the spread expected in any cohort.
# Proportions use the arcsine square root transform to stabilize their variance. Repetition occurs
# in whole lines and passages, so one harmless repeat can shift a short text's value substantially.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.05,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_non_letters / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    quantile: float = 0.999,
    min_cohort_size: int = 30,
) -> DataFrame:
    """Return each row's doc_id, lang, source and ``text_statistics``, plus these quality columns.

    ``base_failed``
        True if the text has too few words (including null or empty text), or too many words in
        repeated windows.
    ``distance``
        The Mahalanobis distance of the row's ``FEATURES`` from its cohort's robust estimate.
    ``kept``
        True if the row passes the base rules and its distance is within the ``quantile`` cutoff
        for a normally distributed cohort.

    Estimates are fitted on the distinct texts that pass the base rules, so duplicates count once
    and get the same result. Null is treated as a separate language or source. Within a language,
    sources with fewer than ``min_cohort_size`` such texts are pooled into one cohort. If the pool
    is still too small, the distance is null and only the base rules apply. Empty input produces
    empty output, and other input columns are ignored.
    """
    doc_counts = docs.select(
        "doc_id",
        "lang",
        "source",
        xxhash64("text").alias("text_hash"),
        text_statistics(col("text")).alias("counts"),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    doc_stats = (
        materialize(doc_counts, "text-statistics")
        .select("doc_id", "lang", "source", "text_hash", "counts.*")
        .withColumn("base_failed", (n_words < max(min_words, 1)) | is_repetitive)
    )
    base_passed = ~col("base_failed")
    features = {
        f"x{i}": when(base_passed, expr(formula)) for i, formula in enumerate(FEATURES)
    }
    vectors = doc_stats.withColumns(
        {"origin": _cohort_key("lang", "source"), **features}
    )

    distinct_texts = materialize(
        vectors.filter(base_passed)
        .select("origin", "lang", "text_hash", *features)
        .distinct(),
        "texts",
    )
    cohorts = Lookup(_assign_cohorts(distinct_texts, min_cohort_size), "origin")
    points = materialize(
        cohorts.join(distinct_texts).select("cohort", *features), "quality-points"
    )
    fit = RobustFit(points, floors=list(FEATURES.values()))
    scored = fit.with_distances(cohorts.join(vectors, "left"))

    is_outlier = col("distance") > chi_square_quantile(quantile, len(FEATURES))
    return scored.select(
        *doc_stats.drop("text_hash").columns,
        sqrt(F.abs("distance")).alias("distance"),
        (base_passed & ~coalesce(is_outlier, lit(False))).alias("kept"),
    )


def _assign_cohorts(texts: DataFrame, min_cohort_size: int) -> DataFrame:
    """Return ``(origin, cohort)`` for each language-source pair in a cohort large enough to fit."""
    origin_counts = texts.groupBy("origin", _cohort_key("lang").alias("cohort")).count()
    is_large = col("count") >= min_cohort_size
    small_origins = origin_counts.filter(~is_large)
    pools = (
        small_origins.groupBy("cohort")
        .agg(F.sum("count").alias("count"))
        .filter(is_large)
    )
    pooled_origins = Lookup(pools.select("cohort"), "cohort").join(small_origins)
    large_origins = origin_counts.filter(is_large).withColumn("cohort", col("origin"))
    return large_origins.unionByName(pooled_origins).select("origin", "cohort")


def _cohort_key(*columns: str) -> Column:
    """Hash the columns as JSON, whose field names distinguish nulls in different columns."""
    return xxhash64(to_json(struct(*columns), {"ignoreNullFields": "false"}))
