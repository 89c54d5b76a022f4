"""A repeatable, distributed synthetic trip generator.

Every random draw is a hash of the seed, the service day, the trip's slot within
the day and the name of the field being drawn, so a trip's values never depend
on how the work is partitioned or on which executor runs it.  Rows are produced
by ``spark.range`` (a fixed number per day) or by exploding per-day counts, so
the generator scales out like any other Spark job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.functions.clocks import add_minutes, clock_minutes, format_clock
from tripwise.functions.calendar import month_key
from tripwise.schema import TRIP_COLUMNS
from tripwise.session import materialised

# Vocabulary and rates of the generated trips, as the legacy generator drew them.
TRANSPORT_TYPES = ["Bus", "Train", "Tram", "Metro"]
ROUTES = [f"Route_{i}" for i in range(1, 11)]
STATIONS = [f"Station_{i}" for i in range(1, 21)]
TRIPS_PER_DAY = 32
DEPARTURE_HOURS = (5, 22)
NIGHT_BUS_HOUR = 3
NIGHT_BUS_RATE = 0.05
RUNNING_MINUTES = (10, 120)
SHORT_TURNAROUND_RATE = 0.05
SHORT_TURNAROUND_MINUTES = (1, 5)
BASE_DELAY_MINUTES = (0, 15)
WEATHER_EXTRA_MINUTES = (10, 60)
WEATHER_REROUTE_RATE = 0.10
PASSENGERS = (1, 100)
WEATHER_DAYS_PER_MONTH = 5

# Slots generated by one task row when days carry their own trip counts.
SLOTS_PER_CHUNK = 50_000
# Chunks generated by one task, if all are full.
CHUNKS_PER_TASK = 4
# Largest list of disruption days joined by broadcast; longer lists use a shuffle join.
MAX_BROADCAST_DAYS = 1_000_000
# Groups in which the data's routes are numbered, so that no task sorts all of them.
ROUTE_GROUPS = 64


def _hash(seed: int, field: str, *cols: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(field), *cols)


def draw_int(seed: int, field: str, lo: int, hi: int, *keys: Column) -> Column:
    """A uniform integer in ``[lo, hi]`` determined by the seed, the field name and the keys."""
    return (F.pmod(_hash(seed, field, *keys), F.lit(hi - lo + 1)) + lo).cast("int")


def draw_unit(seed: int, field: str, *keys: Column) -> Column:
    """A uniform number in ``[0, 1)`` determined by the seed, the field name and the keys."""
    return F.pmod(_hash(seed, field, *keys), F.lit(1 << 30)) / float(1 << 30)


def draw_choice(seed: int, field: str, values: list[str], *keys: Column) -> Column:
    """One of ``values``, uniformly."""
    idx = draw_int(seed, field, 1, len(values), *keys)
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def calendar_days(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (``yyyy-MM-dd``)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("Date")
    )


def trip_slots(spark: SparkSession, start: str, end: str, per_day: int = TRIPS_PER_DAY) -> DataFrame:
    """``per_day`` slots for every day of the range, generated in parallel from ``spark.range``."""
    n_days = spark.range(1).select(F.datediff(F.to_date(F.lit(end)), F.to_date(F.lit(start))) + 1).first()[0]
    ids = spark.range(max(n_days, 0) * per_day)
    return ids.select(
        F.date_add(F.to_date(F.lit(start)), (F.col("id") / per_day).cast("int")).alias("Date"),
        (F.col("id") % per_day).cast("int").alias("slot"),
    )


def slots_from_counts(days: DataFrame, count_col: str = "trips", chunk: int = SLOTS_PER_CHUNK) -> DataFrame:
    """Slots 0..n-1 for each day, from a table of days and trip counts.

    Each day is first cut into chunks of at most ``chunk`` slots and the chunks
    are spread over tasks, so a busy day is generated by many tasks rather
    than one.  The number of tasks follows from the number of slots: chunks are tiny
    until they are filled, so their size says nothing about the work.
    """
    n = F.col(count_col).cast("long")
    chunks = days.filter(n > 0).select(
        "Date", n.alias("_n"), F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("int"))).alias("_chunk")
    )
    chunks = materialised(chunks, "chunks")
    slots = chunks.filter("_chunk = 0").agg(F.sum("_n")).first()[0] or 0
    spread = chunks.repartition(1 + slots // (CHUNKS_PER_TASK * chunk))
    first = F.col("_chunk") * chunk
    last = F.least(first + chunk, F.col("_n")) - 1
    return spread.select("Date", F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("slot"))


def generate_trips(slots: DataFrame, seed: int = 42) -> DataFrame:
    """Undisrupted trips, one per ``(Date, slot)``, with the nine raw columns.

    Departures fall in hours 5-22 (buses in hour 3 at a 5% rate), running times
    are 10-120 minutes (1-5 at a 5% rate), delays 0-15 minutes, and the arrival
    clock is the departure plus running time plus delay, not wrapped at midnight.
    """
    k = (F.col("Date"), F.col("slot"))
    ttype = draw_choice(seed, "type", TRANSPORT_TYPES, *k)
    hour = F.when(
        (ttype == "Bus") & (draw_unit(seed, "night", *k) < NIGHT_BUS_RATE), F.lit(NIGHT_BUS_HOUR)
    ).otherwise(draw_int(seed, "hour", *DEPARTURE_HOURS, *k))
    minute = draw_int(seed, "minute", 0, 59, *k)
    running = F.when(
        draw_unit(seed, "short", *k) < SHORT_TURNAROUND_RATE, draw_int(seed, "short_minutes", *SHORT_TURNAROUND_MINUTES, *k)
    ).otherwise(draw_int(seed, "running", *RUNNING_MINUTES, *k))
    delay = draw_int(seed, "delay", *BASE_DELAY_MINUTES, *k)
    departure = hour * 60 + minute
    return slots.select(
        "Date",
        ttype.alias("TransportType"),
        draw_choice(seed, "route", ROUTES, *k).alias("Route"),
        format_clock(departure).alias("DepartureTime"),
        format_clock(departure + running + delay).alias("ArrivalTime"),
        draw_int(seed, "passengers", *PASSENGERS, *k).alias("Passengers"),
        draw_choice(seed, "from", STATIONS, *k).alias("DepartureStation"),
        draw_choice(seed, "to", STATIONS, *k).alias("ArrivalStation"),
        delay.alias("Delay"),
        F.col("slot"),
    )


def _disruption_days(days: DataFrame) -> DataFrame:
    distinct = days.select("Date").distinct().withColumn("_disrupted", F.lit(True))
    n = distinct.count()
    return F.broadcast(distinct) if n <= MAX_BROADCAST_DAYS else distinct


def apply_disruptions(
    trips: DataFrame,
    days: DataFrame,
    seed: int = 42,
    routes: DataFrame | None = None,
    key_cols: list[str] | None = None,
) -> DataFrame:
    """On listed days, adds 10-60 minutes of delay to every trip and redraws the route of about 10%.

    The arrival clock moves with the delay.  A redrawn route may be the same as
    before.  It is one of ``routes`` (see :func:`numbered_routes`; default: the
    generator's own).  ``key_cols`` are the columns the draws are keyed on (default: the
    slot for generated trips, all trip columns otherwise), so a trip's draws do
    not depend on partitioning.  Adds ``disrupted`` and ``extra_delay``.
    """
    keys = [F.col(c) for c in (key_cols or (["Date", "slot"] if "slot" in trips.columns else TRIP_COLUMNS))]
    joined = trips.join(_disruption_days(days), "Date", "left")
    hit = F.coalesce(F.col("_disrupted"), F.lit(False))
    extra = F.when(hit, draw_int(seed, "weather_delay", *WEATHER_EXTRA_MINUTES, *keys)).otherwise(F.lit(0))
    reroute = hit & (draw_unit(seed, "reroute", *keys) < WEATHER_REROUTE_RATE)
    arrival = F.when(clock_minutes("ArrivalTime").isNotNull(), add_minutes("ArrivalTime", extra)).otherwise(
        F.col("ArrivalTime")
    )
    if routes is None:
        route = F.when(reroute, draw_choice(seed, "weather_route", ROUTES, *keys)).otherwise(F.col("Route"))
    else:
        known = materialised(routes.select(F.col("Route").alias("_route"), F.col("number").alias("_drawn")), "routes")
        drawn = F.pmod(_hash(seed, "weather_route", *keys), F.lit(max(known.count(), 1)))
        # trips that keep their route get numbers that no route has, many of them, so that a shuffle spreads these trips
        joined = joined.withColumn("_drawn", F.when(reroute, drawn).otherwise(-1 - F.pmod(_hash(seed, "spread", *keys), F.lit(100_000))))
        joined = joined.join(known, "_drawn", "left")
        route = F.coalesce("_route", "Route")
    others = [c for c in trips.columns if c not in TRIP_COLUMNS]
    return joined.select(
        "Date",
        "TransportType",
        route.alias("Route"),
        "DepartureTime",
        arrival.alias("ArrivalTime"),
        "Passengers",
        "DepartureStation",
        "ArrivalStation",
        (F.col("Delay") + extra).cast("int").alias("Delay"),
        *others,
        hit.alias("disrupted"),
        extra.cast("int").alias("extra_delay"),
    )


def numbered_routes(trips: DataFrame) -> DataFrame:
    """The distinct non-null routes of some trips, each with a ``number`` from 0 without gaps."""
    group = F.pmod(F.xxhash64("Route"), F.lit(ROUTE_GROUPS)).alias("_group")
    routes = trips.select("Route").filter(F.col("Route").isNotNull()).distinct().select("Route", group)
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = routes.groupBy("_group").agg(F.count(F.lit(1)).alias("_n"))  # one row a group
    first = sizes.select("_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    turn = F.row_number().over(Window.partitionBy("_group").orderBy("Route")) - 1
    return routes.withColumn("_turn", turn).join(first, "_group").select("Route", (F.col("_first") + F.col("_turn")).alias("number"))


def with_month_batch(trips: DataFrame) -> DataFrame:
    """Adds the monthly batch key the generated raw files are named after."""
    return trips.withColumn("batch", F.concat(F.lit("TransportDataOf_"), month_key("Date")))
