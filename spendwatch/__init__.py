"""spendwatch: change-data and card-transaction analytics on Apache Spark.

The library turns a captured change log of a customer ("holder") table and a
stream of card transactions into current-state tables, time-aware enrichment
and two-hour spend alerts, in batch and with Structured Streaming.

Layout:

- ``sources``   readers and decoders: change log, queue messages, topic records.
- ``functions`` column expressions: masking, timestamp parsing, full names.
- ``operators`` DataFrame-to-DataFrame steps: latest values, versions, as-of
  joins, windows, late-row rules, alert change streams.
- ``sinks``     replay-safe writers: keyed and append-only document collections,
  topic folders.
- ``plans``     the named jobs, each a function of ``(spark, data_dir)``.
- ``streaming`` the continuous forms of the jobs.
"""

__all__ = ["session"]
