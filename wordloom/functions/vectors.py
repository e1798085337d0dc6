"""Vector and scoring expressions over ``array<float>`` / ``array<double>`` columns.

All arithmetic is done in double. Spark has no SQL dot product, so it is written
with ``zip_with`` and ``aggregate``; these stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def dot(a: Column | str, b: Column | str) -> Column:
    prods = F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda s, x: s + x)


def norm(a: Column | str) -> Column:
    return F.sqrt(dot(a, a))


def cosine(a: Column | str, b: Column | str, eps: Column | float) -> Column:
    """a·b / max(|a|·|b|, eps): a zero vector scores 0 instead of dividing by zero."""
    e = eps if isinstance(eps, Column) else F.lit(float(eps))
    return dot(a, b) / F.greatest(norm(a) * norm(b), e)


def to_double(a: Column | str) -> Column:
    return F.transform(_c(a), lambda x: x.cast("double"))


def add(a: Column | str, b: Column | str) -> Column:
    return F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") + y.cast("double"))


def sub(a: Column | str, b: Column | str) -> Column:
    return F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") - y.cast("double"))


def scale(a: Column | str, s: Column | float) -> Column:
    f = s if isinstance(s, Column) else F.lit(float(s))
    return F.transform(_c(a), lambda x: x.cast("double") * f)


def average_float(a: Column | str, b: Column | str) -> Column:
    """Elementwise (a + b) / 2 stored as float32."""
    return F.zip_with(_c(a), _c(b), lambda x, y: ((x.cast("double") + y.cast("double")) / 2.0).cast("float"))


def has_nan(a: Column | str) -> Column:
    return F.exists(_c(a), lambda x: F.isnan(x))


def is_zero(a: Column | str) -> Column:
    return F.forall(_c(a), lambda x: x == 0)


def sigmoid(x: Column) -> Column:
    """Overflow-safe logistic function: sigmoid(-1000) = 0, sigmoid(1000) = 1."""
    return F.when(x >= 0, 1.0 / (1.0 + F.exp(-x))).otherwise(F.exp(x) / (1.0 + F.exp(x)))


def log_sigmoid(x: Column) -> Column:
    """log(sigmoid(x)) = min(x, 0) - log(1 + exp(-|x|)), finite for any finite x."""
    return F.least(x, F.lit(0.0)) - F.log1p(F.exp(-F.abs(x)))


def format_fixed6(x: Column) -> Column:
    """A float32 value as text with 6 decimals, rounded half to even like Python.

    ``format_string('%.6f')`` rounds half up on the decimal expansion (0.0078125 gives
    0.007813); pre-rounding with ``bround`` gives Python's 0.007812. ``-0.0`` keeps its
    sign, NaN is ``nan`` and infinities ``inf`` / ``-inf``.
    """
    d = x.cast("double")
    rounded = F.bround(d, 6)
    fixed = F.format_string("%.6f", F.when(rounded == 0, d).otherwise(rounded))
    return (
        F.when(F.isnan(d), F.lit("nan"))
        .when(d == float("inf"), F.lit("inf"))
        .when(d == float("-inf"), F.lit("-inf"))
        .otherwise(fixed)
    )
