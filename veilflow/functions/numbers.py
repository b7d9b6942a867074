"""Decimal parsing into 32-bit floats and map-point rendering."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A signed decimal with an optional exponent, e.g. -95.71, .5, 7., 1e1.
DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def decimal_float(text: Column) -> Column:
    """Text, trimmed of spaces, as a 32-bit float; null unless a decimal.

    The decimal is rounded straight to the nearest float, never via a double.
    Words such as NaN or Infinity and hexadecimal forms are not decimals.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL), trimmed.try_cast("float"))


def shortest_float_text(value: float | None) -> str | None:
    """One float32 as its shortest round-trip text, laid out as described below."""
    if value is None or value != value:
        return None if value is None else "NaN"
    f = np.float32(value)
    if np.isinf(f):
        return "Infinity" if f > 0 else "-Infinity"
    if f == 0:
        return "-0.0" if np.signbit(f) else "0.0"
    mantissa, exp = np.format_float_scientific(f, unique=True, trim="-").split("e")
    exp = int(exp)
    sign = "-" if mantissa.startswith("-") else ""
    digits = mantissa.lstrip("-").replace(".", "")
    if 1e-3 <= abs(float(f)) < 1e7:
        point = exp + 1
        if point <= 0:
            return f"{sign}0.{'0' * -point}{digits}"
        if point >= len(digits):
            return f"{sign}{digits}{'0' * (point - len(digits))}.0"
        return f"{sign}{digits[:point]}.{digits[point:]}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp}"


# Ship this module's code with the tasks, so executors need not have the
# package installed to run the pandas function below.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _float_text(values: pd.Series) -> pd.Series:
    # Coordinates repeat a lot, so each distinct one is rendered once; its bits tell -0.0 from 0.0.
    bits, rows = np.unique(values.to_numpy(np.float32).view(np.int32), return_inverse=True)
    texts = np.array([shortest_float_text(f) for f in bits.view(np.float32)], object)
    return pd.Series(texts[rows], values.index, object).where(values.notna(), None)


def float_text(value: Column) -> Column:
    """A float as the shortest text that reads back as the same float.

    The digits are the fewest significant digits whose decimal rounds back
    to exactly this float, the nearest such decimal (the even one on a tie).
    They are laid out as a plain decimal with at least one fraction digit
    (``20.0``) from 1e-3 up to 1e7, and as ``5.0E-4`` / ``1.2345678E7``
    otherwise.  Spark's own float-to-text does not always give the shortest
    digits, so this runs as an Arrow-batched pandas function; use it on map
    points, not on bulk data.
    """
    return _float_text(value.cast("float"))


def heat_point(lat: Column, lon: Column, weight: Column) -> Column:
    """The weighted map-point literal of one location."""
    return heat_point_text(float_text(lat), float_text(lon), weight)


def heat_point_text(lat_text: Column, lon_text: Column, weight: Column) -> Column:
    """The map-point literal from coordinates already rendered by ``float_text``."""
    return F.concat(F.lit("{location:new google.maps.LatLng("), lat_text, F.lit(","),
                    lon_text, F.lit("),weight:"), weight.cast("string"), F.lit("}"))
