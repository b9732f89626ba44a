"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table survives the loss of any executor, cuts the lineage of iterative work, and shows Spark the true size
of a result, so that it broadcasts only what really is small.
"""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from songshelf.session import is_local
from songshelf.sources import files


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that is deleted when the application exits, and return its path."""
    folder = files.child(_get_shared_root(spark), f"songshelf-{uuid.uuid4().hex}")
    files.create_temporary_folder(spark, folder)
    return folder


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly write the DataFrame to a scratch Parquet table and read it back, so it is computed only once."""
    spark = df.sparkSession
    path = files.child(create_scratch_folder(spark), "rows")
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_local(spark):
        return tempfile.gettempdir()
    raise ValueError(
        "Set spark.checkpoint.dir to a folder that every executor can read and write."
    )
