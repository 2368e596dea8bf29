"""pitwall: motor-racing timing data as Spark jobs.

Landed result and lap deliveries are read under declared schemas, reduced to
each session's current delivery, enriched with the published schedule, stored
as session-partitioned Parquet, and turned into driver features, standings,
lap analytics and point-in-time training sets with the DataFrame API.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
