"""Market basket analysis. A basket is the set of stock codes sold on one invoice."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from tillhouse.operators.baskets import Baskets, frequent_itemsets
from tillhouse.operators.graphs import pagerank
from tillhouse.operators.joins import Lookup
from tillhouse.operators.sales import sales


def pair_rules(silver: DataFrame, min_baskets: int = 10) -> DataFrame:
    """Compute association rules for product pairs found in at least ``min_baskets`` baskets.

    Each row holds the pair's lift and its confidence in both directions.
    """
    baskets = Baskets(_get_basket_items(silver), min_lines=min_baskets)
    count_lookup = Lookup(baskets.item_counts(), "item")
    pairs_df = count_lookup.join(
        baskets.pair_counts(min_baskets), item="item_a", baskets="with_a"
    )
    pairs_df = count_lookup.join(pairs_df, item="item_b", baskets="with_b")
    pair_count = col("baskets")
    count_a = col("with_a")
    count_b = col("with_b")
    return pairs_df.select(
        col("item_a").alias("code_a"),
        col("item_b").alias("code_b"),
        pair_count,
        (pair_count / count_a).alias("confidence_ab"),
        (pair_count / count_b).alias("confidence_ba"),
        (pair_count / count_a * baskets.count / count_b).alias("lift"),
    )


def bundles(
    silver: DataFrame, min_baskets: int = 15, min_support: Fraction = Fraction("0.002")
) -> DataFrame:
    """Find itemsets of two or more products that meet both ``min_baskets`` and ``min_support``."""
    return frequent_itemsets(
        _get_basket_items(silver), min_baskets, min_support
    ).select(
        col("items").alias("codes"),
        size("items").alias("set_size"),
        "baskets",
        "support",
    )


def centrality(silver: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph.

    Edges connect products that appear together in at least ``min_baskets`` baskets.
    """
    edges_df = Baskets(_get_basket_items(silver), min_lines=min_baskets).pair_counts(
        min_baskets
    )
    return pagerank(edges_df.toDF("node", "other", "weight")).withColumnRenamed(
        "node", "stock_code"
    )


def _get_basket_items(silver: DataFrame) -> DataFrame:
    return sales(silver).select("invoice_no", "stock_code").toDF("basket", "item")
