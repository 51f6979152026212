"""Expressions over parsed web-server requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday(date: Column) -> Column:
    """Weekday of a DATE with Monday 0 and Sunday 6."""
    return F.weekday(date)


def site_section(endpoint: Column) -> Column:
    """The endpoint up to, not including, its second '/': '/a/b/c' gives '/a'.

    An endpoint with fewer than two slashes is returned whole ('/', '*', '/a?x=1').
    """
    return F.substring_index(endpoint, "/", 2)
