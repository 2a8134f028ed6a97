"""hoopline: load and analyse basketball statistics on Spark.

The package turns archives of tabular JSON API responses into validated,
season-partitioned tables, loads them incrementally with a completion ledger
and per-game quarantine, and computes player, team, game and lineup
statistics plus analytics over its own runs. Everything is expressed with
DataFrame, SQL and Structured Streaming operations.

Layout:

* ``sources``   - declared-schema readers and the table sinks.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - DataFrame-to-DataFrame operators.
* ``plans``     - jobs that read stored tables and run the operators.
* ``streaming`` - Structured Streaming jobs.
"""

__version__ = "0.1.0"
