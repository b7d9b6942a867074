"""Column expressions built only from Spark's built-in functions."""

from veilflow.functions.text import (
    csv_field_count,
    decode_latin1,
    split_fields,
    strip_trailing_commas,
    utf8_text,
)
from veilflow.functions.masks import mask_digits
from veilflow.functions.tokens import row_token, token_count
from veilflow.functions.timefmt import jdbc_timestamp_text, log_time_text, utc_text
from veilflow.functions.numbers import decimal_float, float_text, heat_point

__all__ = [
    "csv_field_count", "decode_latin1", "split_fields", "strip_trailing_commas",
    "utf8_text", "mask_digits", "row_token", "token_count", "jdbc_timestamp_text",
    "log_time_text", "utc_text", "decimal_float", "float_text", "heat_point",
]
