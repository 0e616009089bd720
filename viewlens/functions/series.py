"""Monitoring series identity and label access."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def label(labels: Column, key: str) -> Column:
    """Value of one label, null when the series does not carry it."""
    return F.try_element_at(labels, F.lit(key))


def series_key(metric: Column, labels: Column) -> Column:
    """Canonical series key ``metric{k1="v1",k2="v2"}`` with labels sorted by key.

    Keys are unique in a map, so sorting the entries sorts by key in code-point order
    (Spark compares strings as UTF-8 bytes). The map's entry order does not matter.
    """
    pairs = F.transform(
        F.array_sort(F.map_entries(labels)),
        lambda e: F.concat(e["key"], F.lit('="'), e["value"], F.lit('"')),
    )
    return F.concat(metric, F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def full_match(value: Column, pattern: str) -> Column:
    """Regex that must match the whole value; a null value never matches."""
    return F.coalesce(value.rlike(f"^(?:{pattern})\\z"), F.lit(False))
