"""Column expressions on short arrays of probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize(weights: Column) -> Column:
    """Scale the weights to sum to one."""
    return F.aggregate(
        weights,
        F.lit(0.0),
        lambda acc, weight: acc + weight,
        lambda total: F.transform(weights, lambda weight: weight / total),
    )


def softmax(log_weights: Column) -> Column:
    """Compute the softmax, subtracting the maximum first to avoid overflow."""
    return normalize(
        F.transform(log_weights, lambda x: F.exp(x - F.array_max(log_weights)))
    )


def vector_sum(values: Column, length: int, weight: Column | float = 1.0) -> Column:
    """Aggregate arrays of the given ``length`` into their element-wise weighted sum."""
    return F.array(*(F.sum(values[i] * weight) for i in range(length)))
