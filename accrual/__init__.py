"""Billing and revenue-recognition analytics on Spark.

The package turns landed webhook top-ups into stored transactions, posts them
to a ledger with retry and dead-letter tracking, spreads deferred revenue over
monthly schedules and reports recognized income, all as DataFrame plans.

Layout:

- ``sources``: table readers with declared schemas, payload parsing, sinks.
- ``functions``: column expressions shared by operators (text, numbers, dates).
- ``operators``: pure DataFrame-to-DataFrame steps.
- ``plans``: whole jobs and named queries over a folder of tables.
- ``streaming``: Structured Streaming versions of the intake, posting,
  statistics and rate-limit jobs.
"""

__version__ = "0.1.0"
