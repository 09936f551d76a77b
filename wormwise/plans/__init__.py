"""Runners that read a folder of tables and return one query's DataFrame.

Each runner has the signature ``(spark, root) -> DataFrame`` where ``root`` is
the folder holding ``<table>.parquet`` files. Parameters that a report needs
(date ranges, ``as_of``) are keyword arguments with the defaults of the
standard weekly run.
"""
