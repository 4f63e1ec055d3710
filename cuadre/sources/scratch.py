"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result there truncates its lineage, protects it from executor loss, and gives the
optimizer accurate size statistics for choosing between a broadcast join and a shuffle join.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cuadre.sources.files import Folder

_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where none is set, a single-machine session gets a temporary folder. A cluster gets an
    error, because its executors could not see one another's local disks.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cuadre-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_scratch_root(spark)}/cuadre/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    The table is kept until it is released or the application exits. ``options`` are passed to
    the writer.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.options(**options).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _SCRATCH_FOLDERS[materialized_df] = Folder(spark, path)
    _SCRATCH_FOLDERS[materialized_df].remove_on_exit()
    return materialized_df


def materialize_measured(
    rows: DataFrame, label: str, measure: Column
) -> tuple[DataFrame, Any]:
    """Like ``materialize``, but also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, measure.alias("measure")), label
    )
    return materialized_df, observation.get["measure"]


def release(*dfs: DataFrame) -> None:
    """Delete the files behind DataFrames from ``materialize`` that are no longer needed.

    Other DataFrames are ignored, so only directories created by this module can be deleted.
    """
    for df in dfs:
        if folder := _SCRATCH_FOLDERS.pop(df, None):
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
