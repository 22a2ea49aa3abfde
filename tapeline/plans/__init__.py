"""Batch jobs and reports; each module also offers the jobs as functions of ``(spark, tables_dir)``."""
