"""End-to-end queries and jobs over a folder of recorded tables.

Every query here is a function ``(spark, root)`` where ``root`` is a
folder holding the tables as ``<name>.parquet``; it returns a
DataFrame. Jobs that write output take an ``out_dir`` (default: a fresh
folder under the session's shared checkpoint folder) and return what
they wrote, read back.
"""
