"""Raw zones and batch-partitioned sinks.

A raw zone is where trip files land.  Two kinds are supported:

* :class:`CsvZone`: a folder of comma-separated files with a header, either flat
  files (``raw/rawTransportDataOf_2021_01.csv``) or one folder per file holding
  Spark part files (``raw/rawTransportDataOf_2021_01.csv/part-*.csv``).
* :class:`TableZone`: trip lines already loaded into a table with a
  ``source_file`` column, plus the zone's listing.

Both answer the same two questions: what is listed (:meth:`listing`), and what
are the trip lines of some entries (:meth:`read`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions.batches import month_batch_key
from tripwise.schema import RAW_SCHEMA, TRIP_COLUMNS
from tripwise.session import work_folder


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path`` on its file system (``file:/…``, ``hdfs://…``)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


#: Rows of raw files that one task writes at most, where the number of parts is given.
ROWS_PER_TASK = 2_000_000
#: Stands for null in the CSV files written here, so that empty text stays empty text.
NULL_MARKER = "\\N"
#: Written for characters that would end a line or be taken for an escape, so that every text comes back and files can be split at line ends.
ESCAPES = (("\\", "\\-"), ("\n", "\\n"), ("\r", "\\r"))


def _texts(df: DataFrame, change, keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) and f.name not in keep else F.col(f"`{f.name}`") for f in df.schema])


def _replaced(text: Column, pairs) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escaped(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``df`` with :data:`ESCAPES` in all text columns but ``keep``."""
    return _texts(df, lambda c: _replaced(c, ESCAPES), keep)


def unescaped(df: DataFrame, null_value: str | None, keep: Sequence[str] = ()) -> DataFrame:
    """Undoes :func:`escaped` for files written by this library, which are those with its null marker."""
    if null_value != NULL_MARKER:
        return df
    pairs = [(new, old) for old, new in reversed(ESCAPES)]
    return _texts(df, lambda c: F.when(c.contains("\\"), _replaced(c, pairs)).otherwise(c), keep)


def csv_scan(spark: SparkSession, paths: str | Sequence[str], schema=RAW_SCHEMA, null_value: str | None = None) -> DataFrame:
    """Reads header CSV files with a fixed schema, clocks as text.

    The header is checked against the schema (``enforceSchema`` off), so a file
    whose columns are reordered fails instead of being bound by position.
    Pass ``schema=None`` to infer types instead.  ``null_value`` is the files' null
    marker, if they have one.
    """
    reader = spark.read.option("header", True)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def _of_file(lines: DataFrame, root_uri: str, null_value: str | None) -> DataFrame:
    """Trip lines with the ``source_file`` they were read from."""
    named = lines.withColumn("source_file", raw_file_name(entry_of(F.col("_metadata.file_path"), root_uri)))
    return unescaped(named, null_value, ["source_file"])


def entry_of(file_path_col, root_uri: str, encoded: bool = True):
    """Folder or file name of the zone entry a file belongs to: the first path component below the root.

    ``_metadata.file_path`` is URL-encoded while the binary-file source's
    ``path`` is not; ``encoded`` says which one is given.
    """
    rest = F.substring(file_path_col, len(root_uri.rstrip("/")) + 2, 1 << 20)
    first = F.substring_index(rest, "/", 1)
    return F.try_url_decode(first) if encoded else first


def raw_file_name(entry):
    """File name of a zone entry; a folder ``batch=K``, as batch writers make it, is the raw file of batch K."""
    return F.when(entry.startswith("batch="), F.concat(F.lit("raw"), F.substring_index(entry, "=", -1), F.lit(".csv"))).otherwise(entry)


class CsvZone:
    """A folder of raw CSV trip files; ``null_value`` is their null marker, if they have one."""

    def __init__(self, spark: SparkSession, root: str, schema=RAW_SCHEMA, null_value: str | None = None):
        self.null_value = null_value
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def listing(self) -> DataFrame:
        """One row per entry of the zone: ``file_path``, ``file_name``, ``landed_at``, ``modified_at``, ``size``.

        Files are listed with the binary-file source, reading metadata only.  An
        entry that is a folder of part files is summed over its files.  Names
        starting with ``_`` or ``.`` are hidden from the listing, as Spark's file
        sources hide them; zero-byte files are skipped too, since they hold no header.
        """
        root_uri = qualify(self.spark, self.root)
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.root)
            .select("path", "modificationTime", "length")
        )
        entries = files.withColumn("entry", entry_of(F.col("path"), root_uri, encoded=False))
        return entries.groupBy("entry").agg(
            F.min("modificationTime").alias("landed_at"),
            F.max("modificationTime").alias("modified_at"),
            F.sum("length").alias("size"),
        ).select(
            F.concat(F.lit(self.root + "/"), F.col("entry")).alias("file_path"),
            raw_file_name(F.col("entry")).alias("file_name"),
            "landed_at",
            "modified_at",
            "size",
        )

    def read(self, entries: Sequence[tuple[str, str]]) -> DataFrame:
        """Trip lines of the given ``(file_name, file_path)`` entries, tagged with ``source_file``."""
        paths = [p for _, p in entries]
        if not paths:
            schema = T.StructType([*RAW_SCHEMA.fields, T.StructField("source_file", T.StringType())])
            return self.spark.createDataFrame([], schema)
        root_uri = qualify(self.spark, self.root)
        return _of_file(csv_scan(self.spark, paths, self.schema, self.null_value), root_uri, self.null_value)

    def scan(self) -> DataFrame:
        """Every trip line of the zone with ``source_file``."""
        root_uri = qualify(self.spark, self.root)
        reader = self.spark.read.option("header", True).schema(self.schema).option("enforceSchema", False)
        if self.null_value is not None:
            reader = reader.option("nullValue", self.null_value)
        return _of_file(reader.option("recursiveFileLookup", True).csv(self.root), root_uri, self.null_value)


#: Ending of a raw file that was converted to Parquet; its own name stands before it.
CONVERTED = ".parquet"


def raw_name(name: Column) -> Column:
    """Name of the raw file that a converted file was made from."""
    return F.regexp_replace(name, r"\.parquet\z", "")


class ParquetZone(CsvZone):
    """A folder of raw files converted to Parquet, each ``<raw file>.parquet``; they go by their own names."""

    def listing(self) -> DataFrame:
        return super().listing().withColumn("file_name", raw_name(F.col("file_name")))

    def read(self, entries: Sequence[tuple[str, str]]) -> DataFrame:
        return self._named(self.spark.read.schema(self.schema).parquet(*[p for _, p in entries])) if entries else super().read(entries)

    def scan(self) -> DataFrame:
        return self._named(self.spark.read.schema(self.schema).parquet(self.root))

    def _named(self, lines: DataFrame) -> DataFrame:
        return lines.withColumn("source_file", raw_name(entry_of(F.col("_metadata.file_path"), qualify(self.spark, self.root))))


class TableZone:
    """Trip lines held in a table with ``source_file``, and the listing of the files they came from."""

    def __init__(self, trips: DataFrame, listing: DataFrame):
        self.trips = trips
        self._listing = listing

    def listing(self) -> DataFrame:
        return self._listing

    def read(self, entries: Sequence[tuple[str, str]]) -> DataFrame:
        names = [n for n, _ in entries]
        return self.trips.filter(F.col("source_file").isin(names))

    def scan(self) -> DataFrame:
        return self.trips


def exact_csv(writer, null_value: str | None = None):
    """CSV writer options that keep text exactly: a header, and no trimming of surrounding spaces.

    With ``null_value`` (for example ``\\N``) nulls are written as that marker, so
    a reader given the same marker tells a null from an empty string.
    """
    writer = writer.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    return writer.option("nullValue", null_value) if null_value is not None else writer


def write_batches(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_col: str = "batch",
    batches: Sequence[str] = (),
    gather: bool = True,
    compression: str | None = None,
) -> None:
    """Writes ``df`` partitioned by batch, replacing only the batches present in ``df``.

    ``batches`` names batches that ``df`` is meant to hold; one that has earlier rows
    but none in ``df`` becomes empty.  ``gather=False`` saves the shuffle that brings a
    batch's rows together, for rows as they were read from files of one batch each, or
    in order of date.
    ``compression`` is one of the format's own, if its default is not wanted.

    Dynamic partition overwrite makes a retried write of the same batches safe:
    their partitions are replaced as a whole, and every other batch is left alone.
    """
    escape = df.sparkSession._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    earlier = [b for b in batches if path_exists(df.sparkSession, f"{path}/{partition_col}={escape(b)}")]
    # few tasks write into each batch, so that a large cluster does not leave thousands of small files; a large batch is split
    rows = escaped(df, [partition_col]) if fmt == "csv" else df
    rows = rows.hint("rebalance", F.col(partition_col)) if gather else rows
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).format(fmt)
    if fmt == "csv":
        writer = exact_csv(writer, NULL_MARKER)
    if compression:
        writer = writer.option("compression", compression)
    writer.save(path)
    if earlier:
        filled = {r[0] for r in df.filter(F.col(partition_col).isin(earlier)).select(partition_col).distinct().collect()}
        for batch in set(earlier) - filled:
            df.drop(partition_col).limit(0).write.mode("overwrite").format(fmt).save(f"{path}/{partition_col}={escape(batch)}")


def read_batches(
    spark: SparkSession, path: str, fmt: str = "parquet", batches: Sequence[str] | None = None, schema=None
) -> DataFrame:
    """A batch-partitioned output; ``batches`` prunes partitions at planning time.

    With ``schema`` given, an output that has no rows yet reads as empty.
    """
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", schema is None).option("nullValue", NULL_MARKER)
    df = reader.load(path)
    if fmt == "csv":
        df = unescaped(df, NULL_MARKER, ["batch"])
    if batches is not None:
        df = df.filter(F.col("batch").isin(list(batches)))
    return df


def monthly_raw_sink(trips: DataFrame, path: str, fmt: str = "csv") -> None:
    """Splits trips into one raw batch per calendar month of ``Date`` and writes them, replacing earlier ones.

    CSV files are compressed with gzip, as trips take several times the space as plain text.
    """
    monthly = trips.filter(F.col("Date").isNotNull()).select(*TRIP_COLUMNS, month_batch_key("Date").alias("batch"))
    write_batches(monthly, path, fmt, compression="gzip" if fmt == "csv" else None)


def write_raw_files(trips: DataFrame, zone_root: str, markers: str | None = None, parts: int | None = None) -> None:
    """Writes dated trips as one raw file per calendar month, ``rawTransportDataOf_yyyy_MM.csv``, each a folder of part files.

    A raw file appears in the zone once it is whole.  With ``markers``, a small file that holds
    its name (``<raw file>.ready``) follows in that folder, for streams that take in files of
    several parts.  ``parts`` is the least number of parts of a month with enough rows; there are
    more if a task would have to write over :data:`ROWS_PER_TASK` rows.  A raw file that is
    already there is an error.
    """
    spark = trips.sparkSession
    staging = work_folder(spark, "raw-files")
    monthly = escaped(trips.filter(F.col("Date").isNotNull()).select(*TRIP_COLUMNS, month_batch_key("Date").alias("batch")), ["batch"])
    monthly = monthly.repartition(max(parts, -(-monthly.count() // ROWS_PER_TASK))) if parts else monthly.hint("rebalance", F.col("batch"))
    exact_csv(monthly.write.partitionBy("batch"), NULL_MARKER).csv(staging)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(staging).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in (zone_root, markers) if markers else (zone_root,):
        fs.mkdirs(path(folder))
    for status in fs.listStatus(path(staging)):
        key = status.getPath().getName()
        if not key.startswith("batch="):
            continue
        name = f"raw{key.removeprefix('batch=')}.csv"
        target = path(f"{zone_root}/{name}")
        if fs.exists(target) or not fs.rename(status.getPath(), target):
            raise FileExistsError(f"{zone_root}/{name}")
        if markers:
            marker = fs.create(path(f"{markers}/{name}.ready"), False)
            marker.write(name.encode())
            marker.close()


def file_manifest(spark: SparkSession, zone_root: str) -> DataFrame:
    """The entries of a raw zone folder as a table (see :meth:`CsvZone.listing`)."""
    return CsvZone(spark, zone_root).listing()


def csv_batch_sink(df: DataFrame, path: str) -> None:
    """Writes one CSV result per batch with a header, replacing earlier results of the same batches."""
    write_batches(df, path, "csv")
