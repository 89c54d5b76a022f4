"""Jobs that materialise the derived tables, partitioned by batch.

Each job computes its table with the operators and writes it with dynamic
partition overwrite, so rerunning a job, or rebuilding a few batches, replaces
exactly the partitions it writes and leaves the rest alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.batches import is_data_file
from tripwise.jobs.incremental import write_outputs
from tripwise.operators import quality as q
from tripwise.operators.enrich import enrich_trips
from tripwise.operators.lineage import row_outcomes
from tripwise.schema import TRANSPORT_COLUMNS, TRIP_COLUMNS
from tripwise.session import materialised, work_folder
from tripwise.sources.files import monthly_raw_sink, path_exists, read_batches, write_batches
from tripwise.sources.tables import with_batch


class RowCountMismatch(RuntimeError):
    """Written tables do not account for every input row."""


def backfill(spark: SparkSession, trips: DataFrame, out_root: str, mode: str = "corrected", fmt: str = "parquet") -> None:
    """Writes transport, peakhour and routes for every batch of ``trips`` (which carry ``batch``)."""
    write_outputs(spark, trips, out_root, mode, fmt)


def stored(table: DataFrame, name: str, gather: bool = True) -> DataFrame:
    """``table`` written by batch to a new folder of the shared work folder, and read back from there.

    For ``gather`` see :func:`tripwise.sources.files.write_batches`.
    """
    path = work_folder(table.sparkSession, name)
    write_batches(table, path, gather=gather)
    return read_batches(table.sparkSession, path, schema=table.schema).select(table.columns)


def write_quarantine(spark: SparkSession, records: DataFrame, clean_path: str, quarantine_path: str) -> dict[str, int]:
    """Splits trip lines into valid rows and rows with the rules they break.

    Valid rows go to ``clean_path``, the others with ``reasons`` to
    ``quarantine_path``, both partitioned by ``source_file``.  The validated
    rows are written once so both writes and the count check read the same rows.
    Files of earlier runs stay as they are, and files given again are replaced; the
    job fails if the clean plus quarantined rows of this run's files differ from the input.
    """
    validated = materialised(q.validate(records).select(*TRIP_COLUMNS, "source_file", "valid", "reasons"), "validated")
    files = [r[0] for r in validated.select("source_file").distinct().collect()]
    total = validated.count()
    valid = validated.filter(F.col("valid")).drop("valid", "reasons")
    flagged = validated.filter(~F.col("valid")).drop("valid")
    write_batches(valid, clean_path, partition_col="source_file", batches=files)
    write_batches(flagged, quarantine_path, partition_col="source_file", batches=files)
    of_this_run = F.col("source_file").isin(files)
    kept = read_batches(spark, clean_path, schema=valid.schema).filter(of_this_run).count()
    held = read_batches(spark, quarantine_path, schema=flagged.schema).filter(of_this_run).count()
    if kept + held != total:
        raise RowCountMismatch(f"{kept} clean + {held} quarantined rows for {total} input rows")
    return {"input": total, "clean": kept, "quarantined": held}


def write_deduplicated(spark: SparkSession, trips: DataFrame, path: str) -> None:
    """Writes one row per distinct trip, under the smallest batch among its copies."""
    write_batches(q.dedupe(trips).select(*TRIP_COLUMNS, "batch", "copies"), path, gather=False)


def write_clean_transport(spark: SparkSession, trips: DataFrame, path: str) -> None:
    """Writes the clean trip table, replacing every batch.

    A trip stands in the smallest batch that holds it, so a changed file can move trips
    of other batches too: the table is always written whole, and a batch left without
    trips becomes empty.
    """
    _write_whole(spark, materialised(q.clean_transport(trips), "clean"), path)


def _write_whole(spark: SparkSession, table: DataFrame, path: str) -> None:
    """Writes ``table``, trips in order of date, by batch; batches that it no longer holds become empty."""
    earlier = []
    if path_exists(spark, path):
        earlier = [r[0] for r in read_batches(spark, path, schema=table.schema).select("batch").distinct().collect()]
    write_batches(table, path, batches=earlier, gather=False)


def account_rows(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Writes the clean trip table to ``path`` and returns what became of every trip line, per source file.

    See :func:`tripwise.operators.lineage.row_outcomes` for the columns.  The table is read
    back and compared with the lines counted as published; :class:`RowCountMismatch` is
    raised if a batch misses a row or has one too many.
    """
    lines = with_batch(records)
    judged = materialised(q.validate(q.dedupe(lines), "first_source", lines.select("source_file")), "judged-trips")
    published = enrich_trips(judged.filter("valid"), "corrected").select(*TRANSPORT_COLUMNS)
    _write_whole(spark, published, path)
    check_same_rows(published, read_batches(spark, path, schema=published.schema))
    return row_outcomes(records.select("source_file", is_data_file(F.col("source_file")).alias("data_file")), judged)


def check_same_rows(expected: DataFrame, written: DataFrame) -> None:
    """Fails if a batch of ``written`` does not hold the rows of ``expected``, in any order: neither their number nor the sum of their hashes may differ."""
    def digest(table, name):
        hashes = F.sum(F.xxhash64(*sorted(expected.columns)).cast("decimal(20,0)"))
        return table.groupBy("batch").agg(F.struct(F.count(F.lit(1)).alias("rows"), hashes.alias("hashes")).alias(name))

    both = digest(expected, "expected").join(digest(written, "written"), "batch", "full")
    wrong = both.filter(~F.col("expected").eqNullSafe(F.col("written"))).first()
    if wrong:
        raise RowCountMismatch(f"batch {wrong['batch']}: {wrong['expected']} expected, {wrong['written']} written")


def write_monthly_split(trips: DataFrame, path: str) -> None:
    """Writes trips as one raw CSV partition per service month, replacing those months."""
    monthly_raw_sink(trips, path, "csv")
