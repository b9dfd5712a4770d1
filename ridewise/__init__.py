"""ridewise: preparation and analysis of taxi trip and fare records on Apache Spark.

Jobs are plain DataFrame functions on the caller's SparkSession: readers for
the raw CSV files and Parquet tables, cleaning rules, payment-type coding,
the trip-fare pairing, reports, data-quality checks, streaming ingestion,
sketches, graph and model jobs.
"""
