"""Parquet tables: source tables in a folder and the bronze/silver/gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from podium.session import run_dir

LAYERS = ("bronze", "silver", "gold")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A source table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType | str, **options: str) -> DataFrame:
    """``<folder>/<name>.parquet``, one file or a folder of files, as a stream of its files.

    The file source takes a plain path for that of a folder; braces make it a
    pattern, which a single file can meet too.
    """
    path = f"{folder.rstrip('/')}/{{{name}.parquet}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def layer_path(root: str, layer: str, table: str) -> str:
    if layer not in LAYERS:
        raise ValueError(f"layer must be one of {LAYERS}, got {layer!r}")
    return f"{root.rstrip('/')}/{layer}/{table}"


def read_layer(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """Read ``<root>/<layer>/<table>`` (all columns; Catalyst prunes)."""
    return spark.read.parquet(layer_path(root, layer, table))


def write_layer(df: DataFrame, root: str, layer: str, table: str) -> str:
    """Replace ``<root>/<layer>/<table>`` with ``df`` and return the path.

    Overwrite replaces the whole folder, so a re-run leaves one copy.  A job
    must not overwrite the folder it reads; the layers are separate folders,
    so no stage does.
    """
    path = layer_path(root, layer, table)
    df.write.mode("overwrite").parquet(path)
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage with files every executor can read, so a lost
    executor costs no recomputation, and lets Spark know the table's true size
    (small tables are then broadcast by Spark's own threshold).
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
