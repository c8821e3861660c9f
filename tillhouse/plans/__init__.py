"""Predefined queries: functions that take ``(spark, location)`` and return a DataFrame.

``location`` is the directory containing the shop's tables. A query that runs a job passes it a scratch
directory and returns the output written there. Each ``*_sql`` module defines the expected results of the
corresponding query module in DuckDB SQL, which the tests use as a reference.
"""
