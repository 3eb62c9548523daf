"""Infer product categories from the words in product names and from co-purchase behaviour.

A name contains words for a product range, colour, material and item type. A word is a good category
if customers who bought one product with that word bought others with it far more often than
expected by chance. This observed-to-expected ratio (lift) is the word's cohesion. It is computed
from per-customer product counts, without generating product pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)

from tillhouse.functions.money import line_value, round_to_cents
from tillhouse.functions.ordering import most_frequent
from tillhouse.functions.text import normalize_text, words
from tillhouse.operators.joins import Lookup
from tillhouse.operators.sales import filter_customer_sales, sales
from tillhouse.sources.scratch import materialize, materialize_measured

UNCATEGORIZED = "(unsorted)"


def discover_categories(silver: DataFrame) -> DataFrame:
    """Assign each product its highest-cohesion word as ``category`` and add category totals.

    Candidate words come from all of a product's descriptions, weighted by line count. A product is
    ``UNCATEGORIZED`` if it shares no word with any other product.
    """
    descriptions = materialize(
        sales(silver)
        .groupBy(
            "stock_code", nullif(normalize_text("description"), lit("")).alias("name")
        )
        .agg(count("*").alias("lines"), F.sum(line_value()).alias("value")),
        "descriptions",
    )
    products = descriptions.groupBy("stock_code").agg(
        most_frequent(col("name"), col("lines")).alias("product_name"),
        round_to_cents(F.sum("value")).alias("revenue"),
    )
    product_words = _get_frequent_words(descriptions)
    candidates = products.join(product_words.table, "stock_code", "left")
    best_candidate = F.max(when(isnotnull("cohesion"), struct("cohesion", "word")))
    categorized = materialize(
        _compute_word_cohesion(silver, product_words)
        .join(candidates, "left")
        .groupBy("stock_code", "product_name", "revenue")
        .agg(
            coalesce(best_candidate["word"], lit(UNCATEGORIZED)).alias("category"),
            best_candidate["cohesion"].alias("cohesion"),
        ),
        "categories",
    )
    totals = categorized.groupBy("category").agg(
        count("*").alias("category_products"),
        round_to_cents(F.sum("revenue")).alias("category_revenue"),
    )
    columns = [*categorized.columns, "category_products", "category_revenue"]
    return Lookup(totals, "category").join(categorized).select(columns)


def _get_frequent_words(descriptions: DataFrame) -> Lookup:
    """Return a ``(stock_code, word)`` lookup of each product's frequent words.

    Words with under half the line count of the product's top word are dropped as typos or notes.
    """
    word_counts = (
        descriptions.withColumn("word", explode(words("name")))
        .groupBy("stock_code", "word")
        .agg(F.sum("lines").alias("lines"))
    )
    max_counts = Lookup(
        word_counts.groupBy("stock_code").agg(F.max("lines").alias("most")),
        "stock_code",
    )
    frequent_words = max_counts.join(word_counts).filter("2 * lines >= most")
    return Lookup(frequent_words.select("stock_code", "word"), "stock_code")


def _compute_word_cohesion(silver: DataFrame, product_words: Lookup) -> Lookup:
    """Return a ``(word, cohesion)`` lookup for words shared by at least two products."""
    customer_products, metrics = materialize_measured(
        filter_customer_sales(silver).select("customer_id", "stock_code").distinct(),
        "owned",
        rows=count("*"),
    )
    multi_product_buyers = Lookup(
        customer_products.groupBy("customer_id")
        .agg(count("*").alias("owns"))
        .filter(col("owns") > 1),
        "customer_id",
    )
    word, n_with_word = col("word"), col("count")
    # Normalize by the number of other products a customer bought so wholesalers do not dominate.
    observed = (
        multi_product_buyers.join(product_words.join(customer_products))
        .select("customer_id", "owns", word)
        .groupBy("customer_id", "owns", "word")
        .count()
        .select(
            "word",
            (n_with_word / (col("owns") - 1) * (n_with_word - 1)).alias("observed"),
        )
    )
    buyer_counts = product_words.table.join(
        customer_products.groupBy("stock_code").count(), "stock_code", "left"
    ).select(word, coalesce("count", lit(0)).cast("double").alias("buyers"))
    expected = (F.sum("buyers") ** 2 - F.sum(col("buyers") ** 2)) / max(
        metrics["rows"], 1
    )
    cohesion = (coalesce(F.sum("observed"), lit(0.0)) + 1) / (expected + 1)
    return Lookup(
        buyer_counts.unionByName(observed, allowMissingColumns=True)
        .groupBy("word")
        .agg(F.round(cohesion, 6).alias("cohesion"), count("buyers").alias("products"))
        .filter(col("products") > 1),
        "word",
    )
