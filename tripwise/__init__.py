"""tripwise: public-transport trip analytics on Spark.

Raw trip files arrive one per month.  The library enriches them into a trip
table, computes peak hours and route statistics per batch, runs incremental and
streaming ingestion, archives old batches and offers many analytical reports,
all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
