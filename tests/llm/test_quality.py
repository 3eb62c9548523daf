"""Test text statistics and robust estimates against Python and NumPy reference implementations."""

import random
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    to_multiset,
    create_docs_df,
    make_edge_case_rows,
    prose,
    split_words,
)
from tillhouse.llm import outliers, quality, queries
from tillhouse.llm.text_statistics import text_statistics
from tillhouse.sources.tables import create_local_dataframe


def reference_text_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    categories = [unicodedata.category(char) for char in "".join(words)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return (
        len(words),
        len(categories),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(category in ("Lu", "Lt") for category in categories),
        sum(category[0] not in "LM" for category in categories),
        len(lines),
        len(lines) - len(set(lines)),
        len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(8)
            }
        ),
    )


def test_text_statistics_match_reference_counts(spark):
    rng = random.Random(5)
    fragments = ["a ", "a ", "a ", "a\n", "É#\U0001f600 ", "\r\n", "<\u00a0>\x0b"]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(120)]
    rows += [
        (200, "a " * 8),
        (201, "a " * 9),
        (202, "ab c " * 4 + "a bc " * 4),
        *make_edge_case_rows(),
    ]
    actual_df = create_docs_df(spark, rows).select(
        "doc_id", text_statistics(col("text"))
    )
    assert to_multiset(actual_df) == to_multiset(
        (row[0], reference_text_counts(row[1])) for row in rows
    )


def test_chi_square_quantiles_match_tabulated_values():
    assert outliers.chi_square_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)
    assert outliers.chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def reweighted_estimate(points: np.ndarray, rng: np.random.Generator) -> tuple:
    """Return the reweighted MCD center and scatter of 3D points, using C-steps from random starts."""

    def squared_mahalanobis(
        subset: np.ndarray, consistency_factor: float = 1.0
    ) -> np.ndarray:
        centered = points - subset.mean(axis=0)
        inv_cov = np.linalg.inv(consistency_factor * np.cov(subset.T, bias=True))
        return np.einsum("ij,jk,ik->i", centered, inv_cov, centered)

    def run_c_steps(subset: np.ndarray) -> np.ndarray:
        for _ in range(30):
            subset = points[
                np.argsort(squared_mahalanobis(subset))[: (len(points) + 4) // 2]
            ]
        return subset

    subsets = [run_c_steps(rng.choice(points, 5, replace=False)) for _ in range(40)]
    best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    inliers = points[squared_mahalanobis(best_subset, 2.457) <= 9.348]
    return inliers.mean(axis=0), 1.078 * np.cov(inliers.T, bias=True)


def test_estimates_are_robust_to_one_third_outliers_per_cohort(spark, as_if_large):
    rng = np.random.default_rng(6)
    transform = np.array([[1, 0.9, 0], [0, 0.3, 0], [0, 0.2, 1]])
    samples = [
        np.vstack(
            [
                rng.normal(size=(1000, 3)) @ transform,
                rng.normal((3, -3, 0), 0.5, (500, 3)),
            ]
        )
        + x
        for x in (0, 20)
    ]
    rows = [
        (c, n, *map(float, x))
        for c, sample in enumerate(samples)
        for n, x in enumerate(sample)
    ]
    points_df = create_local_dataframe(
        spark, rows, "cohort int, row int, x0 double, x1 double, x2 double"
    )
    fit = outliers.RobustFit(points_df, floors=[1e-3] * 3)
    for estimate in fit.estimates.collect():
        center, scatter = reweighted_estimate(samples[estimate.cohort], rng)
        assert estimate.center == pytest.approx(center, abs=0.02)
        assert estimate.scatter == pytest.approx(scatter.ravel(), abs=0.03)
    flagged_counts = Counter(
        row.row >= 1000
        for row in fit.with_distances(points_df).collect()
        if row[-1] > 16.3
    )
    assert flagged_counts[True] == 1000 and flagged_counts[False] < 10


def test_documents_are_evaluated_within_their_cohort(spark):
    def make_table_text(seed: int) -> str:
        return prose(seed).replace(" ", " | ")

    rows = [(n, prose(n), "aa", "prose") for n in range(40)]
    rows += [(100 + n, make_table_text(n), "aa", None) for n in range(40)]
    rows += [(200 + n, prose(n), "zz", f"site{n}") for n in range(40)]
    rows += [
        *[(300, make_table_text(1), "aa", "prose")] * 60,
        (301, make_table_text(1), "zz", "site1"),
    ]
    rows += [
        (302, make_table_text(1), None, "aa"),
        (303, prose(1, 19)),
        (304, prose(1, 20)),
    ]
    rows += [
        (305, f"{prose(1, 85)} {prose(1, 15)}"),
        (306, f"{prose(1, 84)} {prose(1, 15)}"),
    ]
    rows += make_edge_case_rows()
    verdicts = quality.evaluate_quality(create_docs_df(spark, rows)).collect()

    assert len(verdicts) == len(rows)
    failed_ids = {row.doc_id for row in verdicts if row.base_failed}
    assert failed_ids == {303, 306, 9000, 9001, 9002, 9003, -9008, None}
    assert {row.doc_id for row in verdicts if not row.kept} == failed_ids | {300, 301}
    assert [row.distance for row in verdicts if row.doc_id == 302] == [None]


def test_verdicts_agree_with_held_out_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    verdicts_df = queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id")
    counts = to_multiset(verdicts_df.filter("n_words >= 20").select("quality", "kept"))
    assert counts[1, False] <= 0.02 * counts[1, True]
    assert counts[0, True] <= 0.1 * counts[0, False]


def test_empty_input_returns_no_rows(spark):
    assert quality.evaluate_quality(create_docs_df(spark, [])).count() == 0
