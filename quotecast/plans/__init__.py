"""Whole jobs: each reads the stored tables under a root folder and returns a DataFrame.

Every job takes ``(spark, root)``; ``root`` is the folder holding the tables as
``<name>.parquet``. Jobs that persist results write them below
``quotecast.session.store_root(spark, root)`` and return what was stored.
"""
