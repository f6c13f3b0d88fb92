"""Text produced for drivers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sentence a driver receives; NAME and the two-decimal dollar value are
# filled in.
RECOMMENDATION_TEMPLATE = (
    "Based on the time and your current location, the neighborhood with the "
    "highest final potential revenue per minute is %s with a value of $%s."
)


def two_decimals(value: Column) -> Column:
    """A number as text with two decimals, halves rounded away from zero."""
    return F.format_string("%.2f", F.round(value, 2))


def recommendation_text(name: Column, score: Column) -> Column:
    """The one-sentence recommendation for a zone and its final potential."""
    return F.format_string(RECOMMENDATION_TEMPLATE, name, two_decimals(score))
