"""Query entry points: each takes a SparkSession and a directory of Parquet exports, and returns a DataFrame.

No existing warehouse is required. Read-only queries build a single lazy plan over the exports. Queries
that write tables create a scratch warehouse in the shared directory and return the data read back
from it.

Most queries have a matching ``<name>.sql`` file with an independent reference implementation in DuckDB SQL.
"""
