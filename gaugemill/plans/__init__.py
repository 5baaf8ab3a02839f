"""Predefined entry points that run each job, report and model on a data directory.

A plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Any files it writes
go to a new directory under ``spark.checkpoint.dir``. Streaming plans replay the recorded feeds;
most stop the job midway and resume it.

If a plan's result can be expressed in SQL, a DuckDB ``.sql`` file with the same name is stored
next to the plan. The tests compare the plan's output with this reference query.
"""
