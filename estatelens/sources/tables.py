"""Reading and writing the Parquet tables the jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from estatelens.workspace import path_exists


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise FileNotFoundError naming ``path`` when it does not exist."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"{what} not found at {path}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table as Parquet, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_table_counted(df: DataFrame, path: str) -> int:
    """Write a table as Parquet (replacing it) and return its row count, gathered while writing."""
    obs = Observation()
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return int(obs.get["rows"])


def read_table(spark: SparkSession, path: str, what: str = "table") -> DataFrame:
    """Read a Parquet table; a table that was never written is an error naming it."""
    require_path(spark, path, what)
    return spark.read.parquet(path)


def read_source_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the delivered tables, ``<tables_dir>/<name>.parquet``."""
    return read_table(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", name)

