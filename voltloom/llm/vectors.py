"""Aggregate the partial vectors that tasks produce during model fitting."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_vectors_by_row(partials: DataFrame, num_rows: int, num_cols: int) -> np.ndarray:
    """Sum `vector` element-wise per `row` on the cluster and collect only the resulting matrix."""
    entries = (
        partials.select("row", F.posexplode("vector").alias("column", "value"))
        .groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    matrix = np.zeros((num_rows, num_cols))
    matrix[entries["row"].to_numpy(), entries["column"].to_numpy()] = entries[
        "value"
    ].to_numpy()
    return matrix
