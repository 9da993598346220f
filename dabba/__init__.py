"""Food-delivery and loyalty-programme analytics on Spark.

Analyses are DataFrame functions in :mod:`dabba.plans`; runnable jobs taking
``(spark, data_dir)`` are in :mod:`dabba.jobs`.
"""
