"""adtrail: ad-event ingestion and reporting on Spark.

Impression and click messages arrive as tab-separated text on two topics.
This package validates and types them, keeps keyed tables holding the
latest record per request (newest write wins), quarantines bad messages,
resumes stopped streams from their committed progress, enriches
impressions with catalog titles, publishes and exports the keyed tables,
and runs the reports an ad-operations team asks of those tables.

Everything is expressed with DataFrames, Spark SQL and Structured
Streaming, so the same code runs on a laptop and on a large cluster.
"""

from adtrail.schemas import CLICKS, IMPRESSIONS, RecordSpec

__all__ = ["CLICKS", "IMPRESSIONS", "RecordSpec"]
