"""cuadra: load reconciliation and data-governance analytics on Spark.

Compares the row counts that source systems say they exported with the rows
that actually landed, keeps an idempotent control table per period, reports
and ranks discrepancies, and maintains registers of data-quality incidents,
work requests, validation rules and users (search, change feeds, hierarchy
walks, validation and dashboard metrics) as DataFrame jobs.
"""

__version__ = "0.1.0"
