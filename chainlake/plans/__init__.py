"""The jobs: models, views, decoders, ingestion and run-log health.

Every ``*_job(spark, tables_dir)`` function reads the raw tables stored as
``<tables_dir>/<name>.parquet`` and returns the job's result as a DataFrame.
The other functions are pure transformations from DataFrames to a DataFrame.
"""
