"""Numeric expressions with defined behaviour for zero, null and non-finite inputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < float("inf"), value)


def valid_cost_or_null(cost_col: str = "cost") -> Column:
    """Return the campaign cost, or null if it is negative or non-finite."""
    return F.when(F.col(cost_col) >= 0, finite_or_null(F.col(cost_col)))


def scaled_measure(
    value: Column, factor: Column | float, digits: int, log: bool = False
) -> Column:
    """Multiply ``value`` (its natural log if ``log``) by ``factor`` and round half to even."""
    return F.bround((F.log(value) if log else value) * factor, digits)


def derive_child_id(
    parent_id: Column, index: Column, max_children: int = 1000
) -> Column:
    """Derive a unique child id by appending the zero-padded index to the parent id."""
    capacity_error = F.raise_error(
        f"a parent has room for {max_children} children only"
    )
    overflow_error = F.raise_error("a parent's id is too large to derive ids from")
    child_id = F.coalesce(
        F.try_add(F.try_multiply(parent_id, F.lit(max_children)), index), overflow_error
    )
    return F.when(index < max_children, child_id).otherwise(capacity_error)


def z_score(
    successes_a: Column, trials_a: Column, successes_b: Column, trials_b: Column
) -> Column:
    """Return the pooled two-proportion z-score for rate A minus rate B, or null if undefined."""
    pooled_rate = F.try_divide(successes_a + successes_b, trials_a + trials_b)
    pooled_variance = pooled_rate * (1 - pooled_rate)
    diff_variance = F.try_divide(pooled_variance, trials_a) + F.try_divide(
        pooled_variance, trials_b
    )
    rate_diff = F.try_divide(successes_a, trials_a) - F.try_divide(
        successes_b, trials_b
    )
    return F.try_divide(rate_diff, F.sqrt(diff_variance))


def sum_columns(*col_names: str) -> list[Column]:
    """Return one sum aggregate per column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in col_names]
