"""Batch jobs over a folder of tables; every function takes ``(spark, folder)``."""
