"""cabflow: trip-record warehouse jobs on Spark.

Loads monthly trip files, stages and deduplicates trips from several
services, builds a star schema with an incremental fact, and produces
revenue reports, data-quality checks and batch document retrieval, all
as DataFrame / Spark SQL / Structured Streaming jobs.
"""

__version__ = "0.1.0"
