"""Profile formatting for reports. Text is kept verbatim, and null fields become empty strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder label for users without a profile.
UNKNOWN_LABEL = "null"


def _concat_null_as_empty(separator: str, *columns: str) -> Column:
    return F.concat_ws(
        separator, *(F.coalesce(column, F.lit("")) for column in columns)
    )


def format_label() -> Column:
    """Format a profile label as ``first_name: city``."""
    return _concat_null_as_empty(": ", "first_name", "city")


def format_address() -> Column:
    """Format an address as ``street, city, state``."""
    return _concat_null_as_empty(", ", "street", "city", "state")


def format_label_list(labels: Column | str) -> Column:
    """Format an array of labels as ``[label,label]``."""
    return F.concat(F.lit("["), F.array_join(labels, ",", UNKNOWN_LABEL), F.lit("]"))
