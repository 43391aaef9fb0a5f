"""Column expressions shared by the operators: time parsing, rounding, labels."""

from clickmart.functions.labels import lower_trim, title_case
from clickmart.functions.numbers import pct, ratio, round2
from clickmart.functions.times import event_date_of, parse_event_time

__all__ = ["parse_event_time", "event_date_of", "ratio", "pct", "round2", "lower_trim", "title_case"]
