"""storelens: retail analytics as Spark DataFrame jobs.

Sales, customer, product and stock tables go in; data-quality results, sales
KPIs, RFM features, segments, forecasts, churn scores, reorder plans, what-if
scenarios and drift reports come out.  Every operator takes and returns a
lazy DataFrame so Catalyst can prune, push down and fuse across stages.

Packages:
    sources    declared schemas, readers, sinks and load-day landing
    functions  column expressions shared by operators (rounding, text rules)
    operators  DataFrame -> DataFrame analytics
    plans      end-to-end jobs over a folder of tables, incremental merges
    streaming  Structured Streaming jobs over delivered purchase files
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
