"""DataFrame operators for account-style tables.

Each operator takes DataFrames and parameters and returns a DataFrame; none
collects table data to the Spark driver or reads the clock.
"""
