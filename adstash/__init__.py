"""adstash: Spark jobs that keep an ad-media collection queue and catalog.

The library works on tables that an external fetcher fills: a master list of
ads, a work queue, a media catalog, a message log, the batches handed to
collection runs, the ad pages those runs rendered and the media files they
stored.  It selects what to collect next, turns landed pages and files into
catalog rows, and reports on the queue, the catalog and the media store.

Layout:

* ``sources``   -- table schemas, readers and versioned writers.
* ``functions`` -- column expressions and the small Python parsers for HTML
  and media headers.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs over a folder of tables, each taking
  ``(spark, tables_root)``.
* ``streaming`` -- incremental versions of the queue refresh, cataloging and
  file measuring jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
