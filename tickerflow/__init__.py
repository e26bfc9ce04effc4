"""tickerflow: market trades and financial news analytics on Apache Spark.

The package turns landed trade events and scored headlines into one-minute
price bars, hourly activity and sentiment marts, data-quality reports and
live streaming views.  Every job is a composition of DataFrame operations,
so Catalyst plans it and the same code runs on a laptop or a cluster.

Layout:
    functions   Column helpers (safe division, market session, ticker tags)
    sources     Table scans, the trade topic codec, and table sinks
    operators   Staging models, bars, aggregations, dedup and quality checks
    plans       Marts, the analytic questions, and the runnable jobs
    streaming   Structured Streaming jobs for ingest, scoring and live views
"""

__version__ = "0.1.0"
