"""Doubles as the JDK prints them, for messages other JVM services read back.

``Double.toString`` style: the shortest decimal that reads back to the
same double, plain notation for magnitudes in [1e-3, 1e7) and E notation
(``1.0E-4``, ``1.2345678E7``) outside it, ``NaN`` and ``Infinity``
literally. Spark's own cast to string prints what the running JDK prints,
which on older JDKs is not always the shortest form, so the digits come
from Python's ``repr`` (shortest round trip) inside an Arrow-batched
pandas UDF.

This module is pickled by value into the UDF, so executors need nothing
but pandas to run it.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def java_double_string(x: float) -> str:
    """The JDK text of a double."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    sign = "-" if math.copysign(1.0, x) < 0 else ""
    x = abs(x)
    if x == 0.0:
        return sign + "0.0"
    # repr gives the shortest digits that read back to the same double
    mantissa, _, exp_text = repr(x).partition("e")
    exponent = int(exp_text) if exp_text else 0
    whole, _, frac = mantissa.partition(".")
    all_digits = whole + frac
    leading_zeros = len(all_digits) - len(all_digits.lstrip("0"))
    # value = 0.<digits> * 10 ** point
    point = len(whole) - leading_zeros + exponent
    digits = all_digits.lstrip("0").rstrip("0") or "0"
    if 1e-3 <= x < 1e7:
        if point <= 0:
            return f"{sign}0.{'0' * -point}{digits}"
        if point >= len(digits):
            return f"{sign}{digits}{'0' * (point - len(digits))}.0"
        return f"{sign}{digits[:point]}.{digits[point:]}"
    rest = digits[1:] or "0"
    return f"{sign}{digits[0]}.{rest}E{point - 1}"


def _format_batch(values: pd.Series) -> pd.Series:
    return values.map(lambda v: java_double_string(float(v)))


def format_double(x: Column) -> Column:
    """JDK text of a double column, null for null.

    Arrow turns nulls into NaN inside the batch, so nulls are masked here.
    """
    udf = F.pandas_udf(_format_batch, T.StringType())
    return F.when(x.isNotNull(), udf(x))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
