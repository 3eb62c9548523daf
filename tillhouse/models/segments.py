"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, ln, log1p, stddev_pop

from tillhouse.analytics.customers import lifetime_measures
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.sources.scratch import materialize_measured


def cluster_customers(
    silver: DataFrame, clusters: int = 5, restarts: int = 4
) -> DataFrame:
    """Return each known customer's metrics and ``cluster`` from the best of several k-means runs.

    Training uses the exact feature vectors. Only identical vectors are merged, weighted by count.
    """
    features = [F.col("recency_days"), ln("frequency_orders"), log1p("monetary_value")]
    customers, stats = materialize_measured(
        lifetime_measures(silver),
        "customer-measures",
        **{f"mean_{i}": avg(col) for i, col in enumerate(features)},
        **{f"spread_{i}": stddev_pop(col) for i, col in enumerate(features)},
    )
    scaled = [
        (
            (col - stats[f"mean_{i}"]) / stats[f"spread_{i}"]
            if stats[f"spread_{i}"]
            else lit(0.0)
        )
        for i, col in enumerate(features)
    ]
    points, metrics = materialize_measured(
        customers.groupBy(array(*scaled).alias("features")).agg(
            count("*").alias("customers")
        ),
        "customer-points",
        points=count("*"),
    )
    if metrics["points"] < 2:
        return customers.withColumn("cluster", lit(0))

    points = points.withColumn("features", array_to_vector(F.col("features")))

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when it finds fewer than k distinct centroids.
        k_means = KMeans(
            k=clusters, seed=seed, weightCol="customers", tol=1e-3, solver="row"
        )
        return k_means.fit(points)

    def get_selection_key(model: KMeansModel) -> tuple[int, float]:
        return (
            clusters - sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        )

    best = min(
        run_in_parallel(silver.sparkSession, fit, range(restarts)),
        key=get_selection_key,
    )
    clustered = best.transform(
        customers.withColumn("features", array_to_vector(array(*scaled)))
    )
    return clustered.select(*customers.columns, F.col("prediction").alias("cluster"))
