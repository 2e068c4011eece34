"""End-to-end queries: each reads stored tables from a data folder and returns a DataFrame.

Every query takes ``(spark, data_dir)``. SQL constants beside a query state
the same result for a DuckDB session over the same tables; they serve as
independent checks in the test suite.
"""
