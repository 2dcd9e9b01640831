"""Column expressions shared by the jobs.  All run inside Spark's generated code."""

from fleetspark.functions.keys import (
    composite_key, reverse_time_key, reverse_time_millis, decode_reverse_time, timed_key,
)
from fleetspark.functions.text import (
    split_fields, strip_quotes, int32_text, tokenize_column, label_nulls,
)
from fleetspark.functions.windows import (
    DEFAULT_AS_OF, as_utc, window_bounds, in_trailing_window, utc_date, floor_seconds,
)

__all__ = [
    "composite_key", "reverse_time_key", "reverse_time_millis", "decode_reverse_time", "timed_key",
    "split_fields", "strip_quotes", "int32_text", "tokenize_column", "label_nulls",
    "DEFAULT_AS_OF", "as_utc", "window_bounds", "in_trailing_window", "utc_date",
    "floor_seconds",
]
