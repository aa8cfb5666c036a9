"""Splitting gazetteer display names into candidate state parts and country."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statemood.functions.text import strip_whitespace


def _part_from_end(display_name: Column, k: int) -> Column:
    # try_element_at gives null instead of raising when there are fewer parts.
    return strip_whitespace(F.try_element_at(F.split(display_name, ","), F.lit(-k)))


def address_parts(display_name: Column | str) -> Column:
    """Struct of (state_1, state_2, country) from a comma-separated address.

    ``country`` is the last part, ``state_2`` the second-last and ``state_1``
    the third-last; each is stripped of Unicode whitespace and is null when the
    address has too few parts. Empty parts stay ''.
    """
    c = F.col(display_name) if isinstance(display_name, str) else display_name
    return F.struct(
        _part_from_end(c, 3).alias("state_1"),
        _part_from_end(c, 2).alias("state_2"),
        _part_from_end(c, 1).alias("country"),
    )
