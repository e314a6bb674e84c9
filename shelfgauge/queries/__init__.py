"""Reports and jobs exposed as functions that take a SparkSession and a path, grouped by domain.

Reports accept a store or a folder of ``NAME.parquet`` tables. Jobs and streams take such a folder
and do a dry run against a scratch store seeded with its tables, leaving the input unchanged.
Use ``shelfgauge.plans`` and ``shelfgauge.streaming`` to run them against a persistent store.

The ``.sql`` file next to a query is an independent reference implementation in DuckDB SQL.
"""
