"""Batch reports and jobs, with one package per domain.

Their functions take and return DataFrames. Each package's ``queries`` module binds them to the tables in
a data folder, and its ``sql`` folder contains plain SQL equivalents for the exact results.
"""
