"""Approximate quantiles from a mergeable sketch of bounded size."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark uses integer ranks, which can more than double its nominal error in small groups.
_SAFETY_FACTOR = 4


def approx_quantiles(
    value: Column, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Return one aggregate per named quantile, with relative rank error at most `rank_error`."""
    accuracy = math.ceil(_SAFETY_FACTOR / rank_error)
    estimates = F.percentile_approx(value, list(quantiles.values()), accuracy)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
