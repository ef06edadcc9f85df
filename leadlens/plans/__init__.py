"""End-to-end jobs.

Each module holds the jobs of one area as functions of DataFrames, plus a
runnable form ``job(spark, data_dir)`` that reads the named input tables of
``data_dir`` and returns the job's result.
"""
