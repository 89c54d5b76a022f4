"""Retention: move the oldest raw batch out of the live data into the archive, and back.

The live trip lines are a managed table partitioned by ``source_file``; the
zone's listing is a table too.  The oldest data file is the one with the
smallest path, whatever its landing or modification time.

Every move of a file, in either direction, has a number and consists of steps.  A step
is written to the log of moves (``<archive table>_moves``) once it is complete, and does
no harm if it is repeated.  The next run therefore first completes a move that broke off,
wherever that was.  Archived rows stand in a partition of their own for each move, so a
file that comes back and is archived again adds to what is there.  Rows are always checked
where they go before they are removed where they were.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.batches import batch_key
from tripwise.operators import manifest as m
from tripwise.schema import TRIP_COLUMNS
from tripwise.session import work_folder


class ArchiveCheckFailed(RuntimeError):
    """Not every row about to be removed from one table stands in the other."""


def oldest_candidates(listing: DataFrame, committed: DataFrame | None = None, n: int = 1) -> list[tuple[str, str]]:
    """``(file_name, file_path)`` of the ``n`` data files retention takes next.

    With ``committed`` given, only batches already processed are candidates, so
    retention never archives a file the incremental run has not seen.
    """
    files = m.data_files(listing)
    if committed is not None:
        files = files.join(committed.select("batch").distinct(), "batch", "left_semi")
    top = m.oldest_batches(files.select("file_path", "file_name", "batch"), n).orderBy("rank")
    return [(r["file_name"], r["file_path"]) for r in top.collect()]


@dataclass(frozen=True)
class Zones:
    """The tables that hold trip lines and listing entries, live and archived."""

    spark: SparkSession
    live: str
    archive: str
    listing: str
    archived_listing: str

    @property
    def log(self) -> str:
        return f"{self.archive}_moves"

    def create_missing(self) -> None:
        """Creates the archive, its listing and the log of moves on first use."""
        exists = self.spark.catalog.tableExists
        if not exists(self.archive):
            rows = self.spark.table(self.live).select(*TRIP_COLUMNS, "source_file").limit(0).withColumn("move", F.lit(0))
            rows.write.partitionBy("source_file", "move").format("parquet").saveAsTable(self.archive)
        if not exists(self.archived_listing):
            self.spark.table(self.listing).limit(0).withColumn("move", F.lit(0)).write.partitionBy("move").format("parquet").saveAsTable(self.archived_listing)
        if not exists(self.log):
            self.spark.createDataFrame([], "move int, action string, file_name string, step string, path string").write.format("parquet").saveAsTable(self.log)

    def next_move(self) -> int:
        return self.spark.table(self.log).agg(F.coalesce(F.max("move"), F.lit(0)) + 1).first()[0]

    def unfinished(self) -> list[tuple[int, str, str]]:
        """Number, action and file of the moves that broke off."""
        steps = self.spark.table(self.log).groupBy("move", "action", "file_name").agg(F.count_if(F.col("step") == "done").alias("done"))
        return [tuple(r)[:3] for r in steps.filter(F.col("done") == 0).orderBy("move").collect()]

    def run(self, move: int, action: str, name: str) -> None:
        """Takes the steps of a move that are not in the log yet."""
        steps = {"archive": _archive_steps, "restore": _restore_steps}[action](self, name, move)
        paths = {r["step"]: r["path"] for r in self.spark.table(self.log).filter(F.col("move") == move).collect()}
        for step, take in [("begin", lambda _: None), *steps, ("done", lambda _: None)]:
            if step not in paths:
                paths[step] = take(paths)
                entry = self.spark.createDataFrame([(move, action, name, step, paths[step])], self.spark.table(self.log).schema)
                entry.write.mode("append").insertInto(self.log)

    def moves_of(self, name: str) -> list[int]:
        """Numbers of the moves by which the file is in the archive."""
        entries = self.spark.table(self.archived_listing).filter(F.col("file_name") == name)
        return [r[0] for r in entries.select("move").distinct().collect()]


Step = tuple[str, Callable[[dict[str, str | None]], str | None]]


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _staged(rows: DataFrame) -> str:
    """Writes rows to a new shared folder.  A table cannot be overwritten while it is read, and the rows must outlive a crash."""
    path = work_folder(rows.sparkSession, "retention")
    rows.write.parquet(path)
    return path


def _fill_partition(zones: Zones, table: str, place: str, rows: DataFrame, name: str, where: str = "") -> None:
    """Replaces one partition of trip lines, and checks that it holds as many rows as it was given."""
    columns = ", ".join(f"`{c}`" for c in TRIP_COLUMNS)
    zones.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({place}) SELECT {columns} FROM {{rows}}", rows=rows)
    expected = rows.count()
    there = zones.spark.table(table).filter(F.col("source_file") == name)
    found = (there.filter(where) if where else there).count()
    if found != expected:
        raise ArchiveCheckFailed(f"{table} holds {found} of {expected} rows of {name}")


def _drop_partition(zones: Zones, table: str, place: str) -> None:
    zones.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({place})")


def _replace_listing(zones: Zones, path: str) -> None:
    columns = zones.spark.table(zones.listing).columns
    zones.spark.read.parquet(path).select(*columns).write.mode("overwrite").insertInto(zones.listing)


def _remove_listing_entries(zones: Zones, name: str) -> str:
    return _staged(zones.spark.table(zones.listing).filter(F.col("file_name") != name))


def _archive_steps(zones: Zones, name: str, move: int) -> list[Step]:
    spark, file = zones.spark, f"source_file = {_sql_string(name)}"

    def keep_entries(_: dict) -> None:
        columns = ", ".join(f"`{c}`" for c in spark.table(zones.listing).columns)
        spark.sql(f"INSERT OVERWRITE TABLE {zones.archived_listing} PARTITION (move = {move}) SELECT {columns} FROM {zones.listing} WHERE file_name = {_sql_string(name)}")

    return [
        ("rows archived", lambda _: _fill_partition(zones, zones.archive, f"{file}, move = {move}", spark.table(zones.live).filter(file), name, f"move = {move}")),
        ("live rows dropped", lambda _: _drop_partition(zones, zones.live, file)),
        ("entry archived", keep_entries),
        ("listing staged", lambda _: _remove_listing_entries(zones, name)),
        ("listing replaced", lambda paths: _replace_listing(zones, paths["listing staged"])),
    ]


def _restore_steps(zones: Zones, name: str, move: int) -> list[Step]:
    spark, file = zones.spark, f"source_file = {_sql_string(name)}"

    def both() -> DataFrame:
        """The file's archived rows with those that have landed again since."""
        return spark.table(zones.archive).filter(file).select(*TRIP_COLUMNS).unionAll(spark.table(zones.live).filter(file).select(*TRIP_COLUMNS))

    def entries() -> DataFrame:
        return spark.table(zones.listing).unionByName(spark.table(zones.archived_listing).filter(F.col("file_name") == name).drop("move"))

    def drop(table: str, place: str) -> None:
        for number in zones.moves_of(name):
            _drop_partition(zones, table, f"{place}move = {number}")

    return [
        ("rows staged", lambda _: _staged(both())),
        ("rows returned", lambda paths: _fill_partition(zones, zones.live, file, spark.read.parquet(paths["rows staged"]), name)),
        ("archived rows dropped", lambda _: drop(zones.archive, f"{file}, ")),
        ("listing staged", lambda _: _staged(entries())),
        ("listing replaced", lambda paths: _replace_listing(zones, paths["listing staged"])),
        ("archived entry dropped", lambda _: drop(zones.archived_listing, "")),
    ]


def archive_oldest(
    spark: SparkSession,
    live_table: str,
    archive_table: str,
    listing_table: str,
    archive_listing_table: str,
    n: int = 1,
    committed: DataFrame | None = None,
) -> DataFrame:
    """Moves the trip lines of the ``n`` oldest raw files from ``live_table`` to ``archive_table``.

    ``live_table`` is partitioned by ``source_file``, ``archive_table`` (created on
    first use) by ``source_file`` and ``move``.  The listing entries move from
    ``listing_table`` to ``archive_listing_table`` likewise.  Moves that broke off are
    completed first and count towards ``n``.  Returns the moved rows with ``batch``; with
    no candidate nothing moves and no rows return.
    """
    zones = Zones(spark, live_table, archive_table, listing_table, archive_listing_table)
    moves = [move for move, action in _complete(zones) if action == "archive"]
    names = [name for name, _ in oldest_candidates(spark.table(listing_table), committed, n - len(moves))] if len(moves) < n else []
    if not names and not moves:
        return spark.table(live_table).select(*TRIP_COLUMNS, "source_file").limit(0).withColumn("batch", batch_key("source_file"))
    zones.create_missing()
    for name in names:
        moves.append(zones.next_move())
        zones.run(moves[-1], "archive", name)
    return spark.table(archive_table).filter(F.col("move").isin(moves)).drop("move").withColumn("batch", batch_key("source_file"))


def restore_file(spark: SparkSession, live_table: str, archive_table: str, listing_table: str, archive_listing_table: str, name: str) -> None:
    """Brings the archived rows and listing entries of the raw file ``name`` back, from all times it was archived.

    Rows of the file that have landed since stay.  A file that is not in the archive is
    left as it is.  Moves that broke off are completed first.
    """
    zones = Zones(spark, live_table, archive_table, listing_table, archive_listing_table)
    _complete(zones)
    if spark.catalog.tableExists(archive_listing_table) and zones.moves_of(name):
        zones.run(zones.next_move(), "restore", name)


def _complete(zones: Zones) -> list[tuple[int, str]]:
    """Completes the moves that broke off and returns their numbers and actions."""
    broken = zones.unfinished() if zones.spark.catalog.tableExists(zones.log) else []
    for move, action, name in broken:
        zones.run(move, action, name)
    return [(move, action) for move, action, _ in broken]
