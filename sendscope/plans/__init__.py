"""Batch jobs, grouped by domain.

Each job is a DataFrame transformation plus a ``run_<job>(spark, data_dir)`` entry point that loads
its inputs from a dataset directory. Where the result can be expressed in plain SQL, ``<job>.sql``
next to the module provides a DuckDB reference query that the tests compare the job against.
"""
