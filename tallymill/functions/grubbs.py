"""SQL expressions for the p-value of Grubbs' one-sided outlier test (Technometrics 11, 1969)."""

from __future__ import annotations

# The regularised incomplete beta function from Commons Math, which ships with Spark.
_BETA = "reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta', {x}, {a}, 0.5D)"


def _beta_arguments(statistic: str, n: str) -> tuple[str, str]:
    return f"greatest(0D, 1 - {n} * pow({statistic} / ({n} - 1), 2))", f"({n} / 2D - 1)"


def is_provably_insignificant(statistic: str, n: str, alpha: float) -> str:
    """Build a predicate that is true if the test is undefined or a cheap p-value lower bound reaches alpha."""
    x, a = _beta_arguments(statistic, n)
    return f"""CASE WHEN {n} < 3 OR {statistic} IS NULL THEN true
        ELSE {n} / 2D * pow({x}, {a}) / sqrt(pi() * ({a} + 0.5D)) >= {float(alpha)}D END"""


def grubbs_p_value(statistic: str, n: str, ceiling: float = 1.0) -> str:
    """Build SQL for the p-value of statistic G: sample size ``n`` times the Student's t tail probability.

    G exceeds the critical value for alpha exactly when the p-value is below alpha, so no inverse CDF
    is needed. P-values known to be at least ``ceiling`` are returned as 1, which skips the
    incomplete beta function for nearly all rows.
    """
    x, a = _beta_arguments(statistic, n)
    p_value = f"{n} / 2D * double({_BETA.format(x=x, a=a)})"
    return f"if({is_provably_insignificant(statistic, n, ceiling)}, 1D, {p_value})"
