"""Reports and analyses, each a function that takes a SparkSession and a folder of input tables.

The folder contains ``<table>.parquet`` for the tables in ``costloom.sources.schemas``. Queries that
run a job write to a session-scoped temporary folder; call the job in ``costloom.plans`` directly to
persist its output. Each ``*_sql`` module reimplements the corresponding PySpark module in DuckDB
SQL as an independent check.
"""

from datetime import date

# As-of date of the sample tables. Pass ``as_of`` to report on a different date.
SAMPLE_AS_OF = date(2024, 3, 10)
