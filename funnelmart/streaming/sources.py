"""Streaming sources: event files and landing CSV files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Files are read however late their date is. A query's checkpoint keeps the name of
# every file it has read.
OLDEST_FILE = "36500d"


def event_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet event files landing under ``path`` (any depth), read in arrival
    (modification time) order. The checkpoint of the query that reads this
    stream records which files were processed."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFileAge", OLDEST_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def landing_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Whole landing files as they arrive: one row per file with ``path`` and its
    text. CSV exports are a few hundred lines each, so a file is one small row;
    the file path is what makes every file load exactly once."""
    return (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", OLDEST_FILE)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .load(path)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))
    )
