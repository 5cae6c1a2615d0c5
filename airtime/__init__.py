"""airtime: live-TV audience analytics on Spark DataFrames and Structured Streaming.

The library turns raw viewing-log lines into running viewer counts and per-channel
audience shares, keeps the latest rating for each (time key, channel), relays and
archives message topics, and maintains key-value tables. Every step is a plain
``DataFrame -> DataFrame`` function, so batch jobs and streaming jobs share code.

Layout:

* ``airtime.functions`` - column expressions (parsing, rounding, JSON, time, text).
* ``airtime.operators`` - DataFrame transformations (filters, running counts,
  ratings, keyed tables, message numbering).
* ``airtime.sources`` / ``airtime.sinks`` - topics and keyed tables on storage.
* ``airtime.plans`` - whole batch jobs that read inputs and write outputs.
* ``airtime.streaming`` - the same jobs as Structured Streaming queries.
* ``airtime.catalog`` - named queries over a folder of Parquet tables.
"""

__version__ = "0.1.0"
