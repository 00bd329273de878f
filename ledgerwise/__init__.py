"""Spark-native analytics for receivables ledgers fed by spreadsheet snapshots.

The package is organised by what each piece does:

* ``functions``  – ``Column -> Column`` expressions (cleaning, formats, labels).
* ``sources``    – readers for the stored tables and the decoded workbook tables.
* ``operators``  – ``DataFrame -> DataFrame`` transforms (filters, KPIs, checks, order).
* ``plans``      – multi-step jobs: ingest, reports, snapshot refreshes, replicas.
* ``streaming``  – the folder-driven refresh as a Structured Streaming query.
* ``jobs``       – one function per named job, taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
