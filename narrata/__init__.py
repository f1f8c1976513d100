"""narrata: turn free-text car-order narratives into queryable Spark tables.

Layers:

* ``sources``   -- reading landed lines / text files and writing catalog tables
* ``functions`` -- column expressions (text cleanup, field patterns, reply parsing)
* ``operators`` -- DataFrame -> DataFrame building blocks (record assembly,
  extraction, cleansing, star schema, metrics, question answering)
* ``plans``     -- runnable jobs: bronze / silver / star / gold refreshes and the
  named analytics queries, each a function of ``(spark, folder)``
* ``streaming`` -- Structured Streaming versions of ingest, parsing and screening
"""

__version__ = "0.1.0"
