"""The jobs.  Each public job is a function of ``(spark, tables_dir)`` that reads
the stored tables under ``tables_dir`` and returns a lazy DataFrame.

Modules that hold jobs with a reference SQL text keep it beside the job as a
``*_SQL`` constant; it is written for DuckDB over the same tables registered as
views under their table names, and the tests compare the two.
"""
