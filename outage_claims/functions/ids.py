"""Typed id lists: comma-separated SR and incident lists as clerks enter them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SR = "sr"
INC = "inc"


def sr_pieces(text: Column) -> Column:
    """SR list pieces: every space removed, then split on commas (empties kept)."""
    return F.split(F.replace(text, F.lit(" "), F.lit("")), ",", -1)


def inc_pieces(text: Column) -> Column:
    """Incident list pieces: split on commas with spaces kept (empties kept)."""
    return F.split(text, ",", -1)
