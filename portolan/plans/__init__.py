"""The warehouse: cleaning, dimensions, the fact table, analytics, loads and checks.

Every plan is a function from DataFrames to a DataFrame; none reads or writes files except
the loads in ``warehouse``. Modules also hold reference SQL (DuckDB dialect, over the raw
tables registered as views under their names) stating what a plan returns; the tests run
both and compare.
"""
