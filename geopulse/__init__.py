"""geopulse: county message analytics on Spark.

Decodes location-tagged JSON messages, counts them per county by day, month
and five-second interval, keeps those counts current by incremental refresh or
full rebuild, answers map, latest-message and time-series queries, and
synthesizes large reproducible message histories.

Layout:
    sources/    readers for message lines, the live topic and the reference tables
    functions/  Column expressions (date keys, draws, report parsing)
    operators/  DataFrame -> DataFrame transformations shared by batch and stream
    streaming/  Structured Streaming jobs (foreachBatch sinks, file sinks)
    plans/      runnable jobs taking (spark, tables_dir) that read, compute and write
"""

__version__ = "0.1.0"
