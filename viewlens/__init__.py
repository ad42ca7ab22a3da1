"""viewlens: thumbnail and engagement analytics for video collections on Spark.

The package reads harvested video-list pages, thumbnail fetches, annotator
responses and a document collection, and turns them into feature tables,
reports, tuned view-count regressors and streaming jobs.  Every job is a
composition of DataFrame operations, so Catalyst plans and distributes it.

Subpackages:

* ``sources``   - reading tables, page bodies and export files with declared schemas
* ``functions`` - Column expressions (count parsing, label sentiment, hash buckets)
* ``operators`` - reusable DataFrame -> DataFrame building blocks
* ``plans``     - the jobs, each a function of ``(spark, tables_dir)``
* ``streaming`` - Structured Streaming versions of the loading and enrichment jobs
"""

__version__ = "0.1.0"
