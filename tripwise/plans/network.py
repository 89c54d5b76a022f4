"""Station network queries over the trips of data files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.operators import network as n
from tripwise.sources.tables import trips

HUB = "Central Interchange"


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected parts of the station network, named by their smallest station."""
    return n.connected_components(trips(spark, data_dir))


def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of stations over the trip-weighted directed network."""
    return n.pagerank(trips(spark, data_dir))


def station_hops_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest trips needed to reach each station from the central hub."""
    return n.hops_from(trips(spark, data_dir), HUB)
