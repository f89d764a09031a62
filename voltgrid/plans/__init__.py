"""Runnable jobs over a folder of tables: each is ``fn(spark, root) -> DataFrame``."""
