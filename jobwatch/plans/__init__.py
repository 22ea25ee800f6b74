"""Runnable jobs: read an export folder, run operators, write state.

Every job here takes ``(spark, folder)`` plus keyword parameters, reads
the tables of ``folder`` with their declared schemas and returns a
DataFrame.  Jobs that keep state write it under a fresh folder below
``spark.checkpoint.dir``.
"""
