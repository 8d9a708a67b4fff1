"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_folder(spark: SparkSession) -> str:
    """A new path below ``spark.checkpoint.dir``; a session without one gets a temporary folder, which only suits local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that later steps survive lost executors without redoing it."""
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_key() -> list[Column]:
    """Columns ``row_id`` and ``row_part`` that tell rows apart even where ``doc_id`` is null or repeated with other text."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("row_id"), F.xxhash64("text").alias("row_part")]


def documents_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def schema_with(docs: DataFrame, added: dict[str, str]) -> StructType:
    """The schema of ``docs`` with more columns, given by name and type."""
    return StructType([*docs.schema.fields, *StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in added.items())).fields])
