"""Schemas of raw trips and of the three output tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of a raw trip file, in file order.
TRIP_COLUMNS = [
    "Date",
    "TransportType",
    "Route",
    "DepartureTime",
    "ArrivalTime",
    "Passengers",
    "DepartureStation",
    "ArrivalStation",
    "Delay",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("TransportType", T.StringType()),
        T.StructField("Route", T.StringType()),
        T.StructField("DepartureTime", T.StringType()),
        T.StructField("ArrivalTime", T.StringType()),
        T.StructField("Passengers", T.IntegerType()),
        T.StructField("DepartureStation", T.StringType()),
        T.StructField("ArrivalStation", T.StringType()),
        T.StructField("Delay", T.IntegerType()),
    ]
)

TRANSPORT_COLUMNS = TRIP_COLUMNS + ["Year", "Month", "Day", "DayOfWeek", "DelayCategory", "Duration", "batch"]
TRANSPORT_AS_CODED_COLUMNS = TRIP_COLUMNS + ["Year", "Month", "Day", "DelayCategory", "Duration", "batch"]
PEAKHOUR_COLUMNS = ["batch", "DepartureHour", "AvgPassengers", "Peak_hour"]
ROUTES_COLUMNS = ["batch", "Route", "AvgPassengers", "AvgDelay", "Trips"]
