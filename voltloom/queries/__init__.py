"""Ready-to-run queries: each takes a SparkSession and a directory and returns a DataFrame.

`data_dir` is either a warehouse maintained by the main pipeline, whose tables are read directly,
or a landing zone, from which the required tables are computed on the fly. Queries that write
tables also take a `storage_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
See the underlying operators for the business rules and configurable parameters.
"""
