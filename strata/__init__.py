"""strata: lakehouse ingest and medallion jobs written as Spark DataFrame operators.

Raw files and message streams land in bronze tables with audit columns, evolving
schemas and rescued values; data contracts split bronze into quarantine and
governed silver (type 1 upserts and type 2 history); layout jobs cluster and
compact the results; summary jobs join and aggregate on top.

Subpackages:

* ``functions`` - column expressions: JSON parsing with fit rules and rescue,
  type inference, CSV line parsing, ISO-8601 times.
* ``sources`` - table loading, landing-zone writers, message envelopes.
* ``operators`` - DataFrame to DataFrame operators: latest row per key, merges,
  slowly changing dimensions, contracts, layout, schema changes.
* ``streaming`` - incremental file and message ingest with Structured Streaming.
* ``plans`` - the end-to-end jobs for each data domain.
"""

__all__ = ["session"]
