"""shelfcast: retail sales analytics and forecasting as Spark DataFrame jobs.

The package harmonizes differently shaped sales feeds into one table, rolls
them up to gap-free weekly series, derives calendar, lag, rolling and
hierarchy features, forecasts every series at once with statistical
baselines or pooled gradient-boosted trees, and scores forecasts with
holdouts, rolling-origin backtests and segment-level error metrics.

Layout:
    sources    declared schemas, table readers and sinks
    functions  column expressions (dates, safe division, error metrics)
    operators  DataFrame-in, DataFrame-out building blocks
    plans      end-to-end jobs over a folder of tables, one per report
    streaming  Structured Streaming ingestion and scoring jobs
"""

__version__ = "0.1.0"
