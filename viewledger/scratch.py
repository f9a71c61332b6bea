"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from viewledger.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Where the setting is missing, a session on one machine gets a temporary folder. On a cluster
    that folder would be invisible to the other machines, so there it is an error.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _local_checkpoint_dir(spark))
    return configured_dir or sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory and truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metric(rows: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Return a ``checkpoint`` of ``rows`` and a small aggregate computed in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(rows.observe(observation, agg_expr.alias("value")))
    # Spark optimizes the observation away when the plan turns out to be empty.
    if observation._jo.get().isEmpty():
        return checkpointed, checkpointed.agg(agg_expr).first()[0]
    return checkpointed, observation.get["value"]


def checkpoint_as_table(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but materialize as Parquet so that Spark gets accurate size statistics.

    A checkpoint inherits the size estimate of its plan. Iterative self-joins square that estimate
    repeatedly, until computing it takes longer than the job itself.
    """
    path = f"{create_scratch_dir(rows.sparkSession, 'table')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named directory on shared storage that is deleted on process exit."""
    scratch_dir = Location(
        spark, f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.create_temporary_folder()
    return scratch_dir.path


def _local_checkpoint_dir(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    tmp_dir = Location(
        spark, Path(tempfile.gettempdir(), f"viewledger-{uuid.uuid4().hex}").as_uri()
    )
    tmp_dir.create_temporary_folder()
    return tmp_dir.path
