"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

A job loads the tables it needs from ``tables_dir`` and composes operators;
the result is lazy, so callers decide whether to show, write or collect it.
"""
