"""Mergeable, numerically stable summary statistics: count, mean and variance.

A moments value is ``struct<n, mean, squares, low, high>``, where ``squares`` is the sum of squared
deviations from the mean. Merging follows Chan, Golub and LeVeque (1983). The functions build SQL
expressions from the names of their inputs.
"""

from __future__ import annotations

MOMENTS_TYPE = (
    "struct<n: bigint, mean: double, squares: double, low: double, high: double>"
)


def compute_moments(value: str, over_clause: str = "") -> str:
    """Compute the moments of ``value`` as an aggregate, or over a window given as ``OVER (...)``."""
    return f"""named_struct(
        'n', count({value}) {over_clause},
        'mean', avg({value}) {over_clause},
        'squares', var_pop({value}) {over_clause} * count({value}) {over_clause},
        'low', min({value}) {over_clause},
        'high', max({value}) {over_clause})"""


def merge_moments(a: str, b: str) -> str:
    """Merge the moments of two disjoint sets; either may be null or empty."""
    return f"""CASE
        WHEN coalesce({a}.n, 0) = 0 THEN {b}
        WHEN coalesce({b}.n, 0) = 0 THEN {a}
        ELSE named_struct(
            'n', {a}.n + {b}.n,
            'mean', {a}.mean + ({b}.mean - {a}.mean) * {b}.n / ({a}.n + {b}.n),
            'squares', {a}.squares + {b}.squares
                + pow({b}.mean - {a}.mean, 2) * {a}.n * {b}.n / ({a}.n + {b}.n),
            'low', least({a}.low, {b}.low),
            'high', greatest({a}.high, {b}.high))
        END"""


def z_score(value: str, moments: str, ddof: int = 1) -> str:
    """Compute the z-score of ``value``; the result is null if all values in the set are equal."""
    stddev = f"sqrt({moments}.squares / ({moments}.n - {ddof}))"
    return f"""CASE WHEN {moments}.low < {moments}.high
        THEN nanvl(try_divide({value} - {moments}.mean, {stddev}), NULL) END"""
