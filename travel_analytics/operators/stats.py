"""Aggregate statistics that stay defined on degenerate groups.

Under ANSI mode ``corr`` raises on a constant series. These helpers build the
same statistics from population moments and return NULL where a variance is
zero, inside one aggregate per group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: str, y: str) -> Column:
    """Pearson correlation of two columns as an aggregate; NULL when either is constant."""
    return F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))


def ols_slope(x: str, y: str) -> Column:
    """Least-squares slope of ``y`` on ``x`` as an aggregate; NULL when ``x`` is constant."""
    return F.try_divide(F.covar_pop(x, y), F.var_pop(x))
