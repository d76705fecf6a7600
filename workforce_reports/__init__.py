"""Validate employee call and sales extracts and build department reports on Spark.

The package is organised by role:

- ``functions``: column expressions (department normalisation, postcode
  extraction, percentages, exact money sums, strict number parsing).
- ``sources``: readers for the extract tables and for delivered CSV files,
  and the CSV report sink.
- ``operators``: contracts and validation, the employee join, the reports,
  quality gates, data-quality checks, approximate statistics and
  latest-row snapshots.
- ``plans``: end-to-end jobs (validate, load incrementally, build and write
  reports) and one function per named query taking ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of validation, quarantine,
  snapshot upserts and the department report.

Importing the package has no side effects: no session is created and no
files are touched.  Every operator returns a lazy ``DataFrame``; only sinks,
gate enforcement and the jobs in ``plans`` run Spark actions.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
