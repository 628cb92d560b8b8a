"""Column expressions shared by the jobs: text clean-up, tokens and time."""

from burstscope.functions.text import (
    flatten_newlines, split_tokens, strip_line, unescape_entities)
from burstscope.functions.time import (
    hour_index, hour_index_from_key, hour_key, hour_key_from_index,
    hour_start_from_index, parse_wire_time, utc_date, utc_hour)

__all__ = [
    "flatten_newlines", "split_tokens", "strip_line", "unescape_entities",
    "hour_index", "hour_index_from_key", "hour_key", "hour_key_from_index",
    "hour_start_from_index", "parse_wire_time", "utc_date", "utc_hour",
]
