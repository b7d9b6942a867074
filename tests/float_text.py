"""A brute-force rendering of 32-bit floats, for checking map-point text.

It rounds the float's exact binary value to 1, 2, ... significant digits
(half to even) until the decimal reads back as the same float, then lays it
out as a plain decimal from 1e-3 up to 1e7 and as ``d.dddE±n`` otherwise.
"""

import decimal

import numpy as np


def java_float_text(value: float) -> str:
    f = np.float32(value)
    if f == 0:
        return "-0.0" if np.signbit(f) else "0.0"
    exact = decimal.Decimal(float(f))
    for digits in range(1, 10):
        ctx = decimal.Context(prec=digits, rounding=decimal.ROUND_HALF_EVEN)
        rounded = ctx.plus(exact)
        if np.float32(str(rounded)) == f:
            break
    sign, coeff, exp = rounded.as_tuple()
    text = "".join(map(str, coeff)).rstrip("0") or "0"
    exp10 = exp + len(coeff) - 1
    prefix = "-" if sign else ""
    if 1e-3 <= abs(float(f)) < 1e7:
        point = exp10 + 1
        if point <= 0:
            return f"{prefix}0.{'0' * -point}{text}"
        if point >= len(text):
            return f"{prefix}{text}{'0' * (point - len(text))}.0"
        return f"{prefix}{text[:point]}.{text[point:]}"
    return f"{prefix}{text[0]}.{text[1:] or '0'}E{exp10}"
