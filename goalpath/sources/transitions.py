"""Exported transition-graph files: tab-separated edges without a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column order of an exported edge file (differs from the edge table's order).
FILE_COLUMNS = ["url1", "event1", "url2", "event2", "num_pairs", "num_source"]
FILE_SCHEMA = T.StructType([
    T.StructField("url1", T.StringType()),
    T.StructField("event1", T.StringType()),
    T.StructField("url2", T.StringType()),
    T.StructField("event2", T.StringType()),
    T.StructField("num_pairs", T.IntegerType()),
    T.StructField("num_source", T.IntegerType()),
])


def read_transition_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Edges of exported graph files with their schema; quotes in events are data."""
    return spark.read.schema(FILE_SCHEMA).option("sep", "\t").option("quote", "").option("escape", "") \
        .option("header", "false").option("mode", "PERMISSIVE").csv(paths) \
        .withColumn("export_file", F.input_file_name())


def write_transition_files(edges: DataFrame, path: str) -> None:
    """Export edges in the file layout (no header, tab-separated)."""
    edges.select(*FILE_COLUMNS).write.mode("overwrite").option("sep", "\t").option("quote", "") \
        .option("header", "false").csv(path)
