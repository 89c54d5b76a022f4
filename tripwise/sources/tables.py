"""Reading the trip tables from a data folder.

A data folder holds one Parquet dataset per table: ``trip_records`` (trip lines
read from raw files, with the ``source_file`` each line came from),
``raw_files`` (the raw zone's listing), ``batch_commits`` (the processing log)
and ``weather_days`` (disruption reports).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.batches import batch_key, is_data_file


#: Most bytes of a table's files that one task reads.
TASK_BYTES = 16 << 20
_SPLIT = "spark.sql.files.maxPartitionBytes"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder.

    Trips take some 10 bytes in a file and over 150 in memory, so the 128 MB that Spark
    gives a task by default would not fit when a task groups or sorts them.  Unless the
    session has a limit of its own, it is lowered to :data:`TASK_BYTES` from now on.
    """
    if spark.conf.get(_SPLIT) in (f"{128 << 20}b", "128m", "128MB"):
        spark.conf.set(_SPLIT, TASK_BYTES)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def with_batch(trips: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Trips of data files only (``.csv``, case-sensitive), each tagged with its batch key."""
    return trips.filter(is_data_file(F.col(source_col))).withColumn("batch", batch_key(F.col(source_col)))


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trip lines, from every file, as stored."""
    return read_table(spark, data_dir, "trip_records")


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip lines of data files, repeated rows kept, with ``batch``."""
    return with_batch(trip_records(spark, data_dir))


def raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_files")


def batch_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_commits")


def weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_days")
