"""The jobs: one function per report, model or tuning run.

Each public job takes a SparkSession and the folder that holds the tables
(one ``<table>.parquet`` per table) plus its own parameters, and returns a
DataFrame.  Jobs that must also write tables (clean and quarantine outputs,
side tables) write them below the shared folder named by
``spark.checkpoint.dir`` and return the main result read back from storage.
"""
