"""Star schema for reporting tools: a sales fact table and dimensions with stable surrogate keys."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.config import LakeConfig, RunDate, parse_run_date
from tillhouse.errors import ConfigError
from tillhouse.operators.joins import Lookup, anti_join
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.operators.running import with_running_totals
from tillhouse.plans.events import log_event
from tillhouse.plans.silver import read_silver
from tillhouse.sources import layers
from tillhouse.sources.keyed_table import KeyedTable

# Maps each dimension's surrogate key to its natural key columns. Matching is null-safe.
DIMENSIONS = {
    "product_key": ("stock_code", "description"),
    "customer_key": ("customer_id",),
    "country_key": ("country",),
}


def run_star(
    spark: SparkSession, config: LakeConfig, run_date: RunDate | None = None
) -> None:
    """Load a silver run date into the star schema of the history layer."""
    run_date = parse_run_date(run_date)
    path = f"{config.layer_path('history')}/star"
    if run_date not in layers.list_run_dates(spark, config, "silver"):
        raise ConfigError(f"the silver layer has no run date {run_date}")
    batch_df = read_silver(spark, config).filter(col("ingest_date") == run_date)
    StarSchema(spark, path, batch_df.schema).load(batch_df, [run_date])
    log_event("history", "star_done", run_date, path=path)


class StarSchema:
    """A fact table partitioned by run date, with one table per entry in ``DIMENSIONS``.

    New dimension members are written before their facts, so an interrupted load is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str, silver_schema: StructType):
        self.spark = spark
        self.facts_path = f"{path}/facts"
        self.silver_schema = silver_schema
        self.dimensions = {
            key: KeyedTable(
                spark,
                f"{path}/{key.removesuffix('_key')}",
                StructType(
                    [StructField(key, LongType()), *(silver_schema[c] for c in columns)]
                ),
                [key],
                reader=(
                    layers.read_drifting
                    if "customer_id" in columns
                    else layers.read_folders
                ),
            )
            for key, columns in DIMENSIONS.items()
        }

    def load(self, silver: DataFrame, run_dates: Sequence[date] = ()) -> None:
        """Insert new dimension members and overwrite the affected fact partitions.

        This covers every run date present in ``silver`` or listed in ``run_dates``.
        """
        run_in_parallel(
            self.spark, lambda key: self._add_members(key, silver), DIMENSIONS
        )
        facts = silver
        for key, columns in DIMENSIONS.items():
            natural_key = struct(*columns).alias("member")
            key_lookup = Lookup(
                self.dimensions[key].read().select(natural_key, key), "member"
            )
            facts = key_lookup.join(facts.select("*", natural_key)).drop(
                "member", *columns
            )
        layers.overwrite_run_partitions(facts, self.facts_path, run_dates)

    def read(self) -> DataFrame:
        """Join facts to dimensions and return the three surrogate keys and all silver columns."""
        dimension_columns = {
            name for columns in DIMENSIONS.values() for name in columns
        }
        fact_fields = [
            field for field in self.silver_schema if field.name not in dimension_columns
        ]
        schema = StructType(
            [*(StructField(key, LongType()) for key in DIMENSIONS), *fact_fields]
        )
        facts = layers.read_partitions(self.spark, self.facts_path, schema)
        for key, dimension in self.dimensions.items():
            facts = Lookup(dimension.read(), key).join(facts)
        return facts.select(*DIMENSIONS, *self.silver_schema.names)

    def _add_members(self, key: str, silver: DataFrame) -> None:
        """Insert new members, continuing the surrogate key sequence in first-seen date order."""
        columns = DIMENSIONS[key]
        existing_df = self.dimensions[key].read()
        incoming_df = silver.groupBy(*columns).agg(
            F.min("ingest_date").alias("first_seen")
        )
        new_members = anti_join(incoming_df, existing_df, columns)
        ranked_df = with_running_totals(
            new_members, [], ["first_seen", *columns], members=lit(1)
        )
        surrogate_key = existing_df.count() + col("members_before") + 1
        self.dimensions[key].upsert(ranked_df.withColumn(key, surrogate_key))
