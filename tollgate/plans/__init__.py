"""Whole jobs and named queries over stored tables.

Each query function takes a session and the folder holding the tables
(``<tables_dir>/<table>.parquet``) and returns a lazy DataFrame; job
functions also write their outputs under a folder they are given.
"""
