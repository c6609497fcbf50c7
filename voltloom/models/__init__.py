"""Models trained on the silver fact tables, using SQL for features and Spark ML for fitting."""
