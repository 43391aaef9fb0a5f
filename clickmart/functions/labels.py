"""Label normalisation.

Labels arrive padded with spaces and in mixed letter case.  ``lower_trim``
removes outer spaces and lower-cases; ``title_case`` removes outer spaces
and upper-cases the first letter of each space-separated word, lower-casing
the rest, in any script.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_trim(c) -> Column:
    return F.lower(F.trim(_col(c)))


def title_case(c) -> Column:
    return F.initcap(F.trim(_col(c)))


def lower_trim_sql(x: str) -> str:
    return f"lower(trim({x}, ' '))"


def title_case_sql(x: str) -> str:
    # Split on single spaces, capitalise each piece, join again.
    return (f"(CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(trim({x}, ' '), ' '), "
            f"lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') END)")
