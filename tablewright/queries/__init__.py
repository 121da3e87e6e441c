"""Predefined reports and jobs over a data directory, each a function of `(spark, data_dir)`.

A job never modifies its input directory. It runs against a new `Database` in the cluster's shared
directory and returns a report of its results.

Where a result can be expressed in SQL, a constant next to the function holds the equivalent DuckDB query,
named `<FUNCTION_NAME>_SQL`. The tests compare the function's output against that query.
"""

from datetime import datetime

# Fixed run time of these jobs, used for defaults, audit timestamps and expirations.
AS_OF = datetime(2024, 1, 15)
