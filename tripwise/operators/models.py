"""Predictive models over trips: delay category and minutes, demand forecasts,
station clusters and anomaly scores.

Features come only from what is known before a trip arrives: route, transport
type, departure hour, weekday, month and whether the day had a weather report.
Training and scoring are Spark jobs: Spark ML estimators where a learned model
is needed, grouped aggregates where the estimate is a statistic of a segment.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.functions.calendar import day_of_week, month_key
from tripwise.functions.clocks import clock_hour, trip_duration
from tripwise.functions.delays import delay_category
from tripwise.operators.reports import with_weather_flag
from tripwise.schema import TRIP_COLUMNS

# Largest statistics table joined back to trips by broadcast; larger ones use a shuffle join.
MAX_BROADCAST_ROWS = 2_000_000
# Loads outside this range are recording errors: -1 and 99999 mean that nobody counted.
LOAD_RANGE = (0, 10_000)


def counted_load() -> Column:
    """The trip's passengers, null if they were not counted."""
    return F.when(F.col("Passengers").between(*LOAD_RANGE), F.col("Passengers"))


def _named(df: DataFrame, spellings: DataFrame, field: str, column: str) -> DataFrame:
    """``df`` with ``column`` in its canonical spelling (see ``quality.standardize_text_values``)."""
    names = spellings.filter(F.col("field") == field).select(F.col("raw").alias(column), "canonical")
    return df.join(names, column).withColumn(column, F.col("canonical")).drop("canonical")


def features(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Adds the model features: ``f_hour``, ``f_dow``, ``f_month``, ``f_weather``, ``f_type`` and ``f_route``."""
    flagged = with_weather_flag(trips, weather)
    return flagged.select(
        "*",
        F.coalesce(clock_hour("DepartureTime"), F.lit(-1)).cast("double").alias("f_hour"),
        F.coalesce(day_of_week("Date"), F.lit(0)).cast("double").alias("f_dow"),
        F.coalesce(F.month("Date"), F.lit(0)).cast("double").alias("f_month"),
        F.col("weather_day").cast("double").alias("f_weather"),
        F.coalesce(F.lower(F.trim("TransportType")), F.lit("?")).alias("f_type"),
        F.coalesce(F.upper(F.trim("Route")), F.lit("?")).alias("f_route"),
    )


def split_by_date(df: DataFrame, cutoff: str, end: str) -> tuple[DataFrame, DataFrame]:
    """Rows dated before ``cutoff`` (training) and from ``cutoff`` to ``end`` inclusive (test)."""
    train = df.filter(F.col("Date") < F.lit(cutoff).cast("date"))
    test = df.filter(F.col("Date").between(F.lit(cutoff).cast("date"), F.lit(end).cast("date")))
    return train, test


def delay_category_classifier(train: DataFrame, test: DataFrame, seed: int = 42) -> DataFrame:
    """Fits a decision tree on the training trips and predicts each test trip's delay category.

    Returns the test trips' nine columns plus ``predicted``.
    """
    labelled = train.withColumn("label_text", delay_category("Delay"))
    label_index = StringIndexer(inputCol="label_text", outputCol="label").fit(labelled)
    index = StringIndexer(inputCols=["f_type", "f_route"], outputCols=["i_type", "i_route"], handleInvalid="keep").fit(labelled)
    bins = max(32, *(len(labels) + 1 for labels in index.labelsArray))
    pipeline = Pipeline(
        stages=[
            index,
            VectorAssembler(
                inputCols=["f_weather", "f_hour", "f_dow", "f_month", "i_type", "i_route"], outputCol="features"
            ),
            DecisionTreeClassifier(maxDepth=10, maxBins=bins, minInstancesPerNode=20, seed=seed),
        ]
    )
    model = pipeline.fit(label_index.transform(labelled))
    scored = model.transform(test)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted", labels=label_index.labels)
    return to_text.transform(scored).select(*TRIP_COLUMNS, "predicted")


def segment_median_regression(train: DataFrame, test: DataFrame) -> DataFrame:
    """Predicts delay minutes as the median training delay of the trip's segment.

    Segments are (weather day, transport type, departure hour), backing off to
    (weather day, transport type), then (weather day), then all trips.  The
    median minimises absolute error within a segment; medians come from
    mergeable quantile sketches, so a large segment is no harder than a small one.
    """
    levels = [["f_weather", "f_type", "f_hour"], ["f_weather", "f_type"], ["f_weather"], []]
    scored = test
    prediction: Column | None = None
    for i, keys in enumerate(levels):
        med = F.percentile_approx("Delay", 0.5, 10_000).cast("double").alias(f"_m{i}")
        table = train.groupBy(*keys).agg(med, F.count(F.lit(1)).alias("_n"))
        if keys:
            table = table.filter(F.col("_n") >= 30)
        scored = _attach(scored, table.drop("_n"), keys)
        prediction = F.col(f"_m{i}") if prediction is None else F.coalesce(prediction, F.col(f"_m{i}"))
    return scored.select(*TRIP_COLUMNS, prediction.alias("predicted_delay"))


def _attach(scored: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Joins a segment table to the trips; broadcast only when its row count is small."""
    if not keys:
        value = table.select(table.columns[0]).first()
        return scored.withColumn(table.columns[0], F.lit(value[0] if value else None).cast("double"))
    n = table.count()
    right = F.broadcast(table) if n <= MAX_BROADCAST_ROWS else table
    return scored.join(right, keys, "left")


def monthly_route_passengers(trips: DataFrame, spellings: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Passengers per route and service month within ``first_month``..``last_month`` (``yyyy-MM-01``).

    A trip whose load was not counted adds nothing.  Trips are summed per spelling
    before those are brought together, so the join sees few rows.
    """
    start = F.trunc("Date", "month")
    per_spelling = (
        trips.filter(F.col("Route").isNotNull() & F.col("Date").isNotNull())
        .filter(start.between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date")))
        .groupBy("Route", start.alias("month_start"))
        .agg(F.sum(counted_load().cast("long")).alias("p"))
    )
    named = _named(per_spelling, spellings, "Route", "Route")
    return named.groupBy("Route", "month_start").agg(F.coalesce(F.sum("p"), F.lit(0)).alias("passengers"))


def linear_trend_forecast(monthly: DataFrame, horizon: int = 3, history: int = 24, last_month: str | None = None) -> DataFrame:
    """Per route: least-squares trend over the ``history`` months up to ``last_month``, extended ``horizon`` months ahead.

    All routes are forecast for the same months, those after ``last_month`` (default:
    the latest in ``monthly``).  A route without trips in that history no longer
    runs and is forecast at zero.
    """
    last = F.lit(last_month or monthly.agg(F.max("month_start")).first()[0]).cast("date")
    number = lambda day: (F.year(day) * 12 + F.month(day)).cast("double")
    recent = number("month_start") > number(last) - history
    t, p = F.when(recent, number("month_start") - number(last)), F.when(recent, F.col("passengers"))
    fit = monthly.filter(F.col("month_start") <= last).groupBy("Route").agg(
        F.regr_slope(p, t).alias("slope"),
        F.regr_intercept(p, t).alias("intercept"),
        F.avg(p).alias("mean_passengers"),
        F.count(p).alias("months_used"),
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    estimate = F.coalesce(F.col("intercept") + F.col("slope") * F.col("h"), F.col("mean_passengers"), F.lit(0.0))
    return ahead.select(
        "Route",
        month_key(F.add_months(last, F.col("h"))).alias("month"),
        F.col("h").alias("horizon"),
        F.greatest(estimate, F.lit(0.0)).alias("forecast_passengers"),
        "months_used",
    )


def hourly_boarding_profiles(trips: DataFrame, spellings: DataFrame) -> DataFrame:
    """Per departure station: share of its boardings in each hour (``h0``..``h23``) and its trips.

    A trip whose load was not counted is one of the station's trips but boards nobody.
    """
    hourly = (
        trips.select(F.col("DepartureStation").alias("station"), clock_hour("DepartureTime").alias("hour"), counted_load().cast("long").alias("p"))
        .filter(F.col("station").isNotNull() & F.col("hour").isNotNull())
        .groupBy("station", "hour")
        .agg(F.coalesce(F.sum("p"), F.lit(0)).alias("p"), F.count(F.lit(1)).alias("n"))
    )
    kept = _named(hourly, spellings, "Station", "station")
    per_hour = kept.groupBy("station").pivot("hour", list(range(24))).agg(F.sum("p"))
    totals = kept.groupBy("station").agg(F.sum("p").alias("boarded"), F.sum("n").alias("trips"))
    hours = [str(h) for h in range(24)]
    joined = per_hour.join(totals, "station")
    shares = [
        F.coalesce(F.try_divide(F.col(h).cast("double"), F.col("boarded")), F.lit(0.0)).alias(f"h{h}") for h in hours
    ]
    return joined.select("station", "trips", *shares)


def cluster_profiles(profiles: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """K-means clusters of the hourly profiles; returns station, cluster, trips and the profile's peak hour."""
    cols = [f"h{h}" for h in range(24)]
    vectors = VectorAssembler(inputCols=cols, outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features", predictionCol="cluster").fit(vectors)
    peak = F.array_position(F.array(*[F.col(c) for c in cols]), F.array_max(F.array(*[F.col(c) for c in cols]))) - 1
    return model.transform(vectors).select("station", F.col("cluster").cast("int"), "trips", peak.cast("int").alias("peak_hour"))


def anomaly_scores(trips: DataFrame) -> DataFrame:
    """Scores each trip by how far its delay, duration and load lie from its route and hour.

    Per (Route, departure hour) the mean and standard deviation of each measure
    are aggregated, then joined back; a trip's score is the root of the summed
    squared z-scores of the measures it has.  Loads that nobody counted are left out
    of the statistics, so they stand out instead of hiding others.  The statistics table has one row
    per route and hour and is broadcast only when its size is checked small,
    so the hot route never funnels its trips into one join task.
    """
    base = trips.withColumn("Duration", trip_duration("DepartureTime", "ArrivalTime")).withColumn(
        "DepartureHour", clock_hour("DepartureTime")
    )
    measures = {"Delay": "z_delay", "Duration": "z_duration", "Passengers": "z_passengers"}
    keys = ["Route", "DepartureHour"]
    usual = {m: counted_load() if m == "Passengers" else F.col(m) for m in measures}
    stats = base.groupBy(*keys).agg(
        *[F.avg(c).alias(f"_mean_{m}") for m, c in usual.items()], *[F.stddev_samp(c).alias(f"_sd_{m}") for m, c in usual.items()]
    )
    n = stats.count()
    right = F.broadcast(stats) if n <= MAX_BROADCAST_ROWS else stats
    cond = [base["Route"].eqNullSafe(right["Route"]), base["DepartureHour"].eqNullSafe(right["DepartureHour"])]
    joined = base.join(right, cond, "left").drop(right["Route"]).drop(right["DepartureHour"])
    z = {
        out: F.when(F.col(f"_sd_{m}") > 0, (F.col(m) - F.col(f"_mean_{m}")) / F.col(f"_sd_{m}"))
        for m, out in measures.items()
    }
    score = F.sqrt(sum(F.coalesce(F.pow(c, 2), F.lit(0.0)) for c in z.values()))
    return joined.select(*TRIP_COLUMNS, "batch", "DepartureHour", "Duration", *[c.alias(k) for k, c in z.items()], score.alias("score"))
