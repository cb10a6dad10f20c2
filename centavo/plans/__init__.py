"""Named queries over a folder of Parquet tables.

Every query is a function of `(spark, data_dir)` that returns a DataFrame. Where the result can be
expressed in SQL, a constant next to the function holds the equivalent DuckDB query, and the tests
compare the two.
"""

QUERY_MODULES = (
    "records",
    "reports",
    "dashboard",
    "loads",
    "upkeep",
    "processor",
    "streams",
    "trends",
    "amounts",
    "audits",
    "matching",
    "models",
)
