"""Intermediate results, materialized in shared storage to survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.config import LakeConfig
from tillhouse.errors import ConfigError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``<spark.checkpoint.dir>/tillhouse/<application id>``."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ConfigError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tillhouse/{sc.applicationId}/{label}-{uuid4().hex}"


def new_scratch_config(spark: SparkSession, **settings) -> LakeConfig:
    """Create the config for a new, empty lake in the scratch folder."""
    return LakeConfig(root=new_scratch_path(spark, "lake"), **settings)


def materialize(frame: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, so it is computed only once.

    This truncates lineage, allows column pruning for each consumer, and gives the optimizer
    accurate size statistics for choosing a join strategy.
    """
    path = new_scratch_path(frame.sparkSession, label)
    output_df = frame.hint("rebalance", *partition_by) if partition_by else frame
    output_df.write.partitionBy(*partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_measured(
    frame: DataFrame, label: str, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``frame`` and return it with the metrics observed during the write."""
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    return (
        materialize(frame.observe(observation, *metric_exprs), label),
        observation.get,
    )
