"""Array and map helpers. Null arrays and maps are treated as empty."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def entry_count(collection: Column | str) -> Column:
    return F.greatest(F.size(collection), F.lit(0))


def array_or_empty(values: Column | str) -> Column:
    return F.coalesce(values, F.array())


def array_sum(numbers: Column | str) -> Column:
    """Sum the non-null elements, returning 0 if there are none."""
    return F.zeroifnull(
        F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + F.zeroifnull(x))
    )


def first_where(values: Column | str, predicate: Callable[[Column], Column]) -> Column:
    return F.get(F.filter(values, predicate), 0)


def id_of_type(entries: Column | str, entry_type: str) -> Column:
    """Return the ``id`` of the first entry whose ``type`` matches ``entry_type``, ignoring case."""
    return first_where(
        entries, lambda entry: F.lower(entry["type"]) == entry_type.lower()
    )["id"]


def lookup(mapping: Mapping[object, object], key: Column) -> Column:
    """Look up ``key`` in a mapping of literals, returning null if it is absent."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[key]


def distinct_joined(values: Column) -> Column:
    """Join the distinct non-empty strings with commas, in order of first occurrence."""
    return F.concat_ws(",", F.array_distinct(F.array_remove(values, "")))


def overlay_maps(under: Column, over: Column) -> Column:
    """Merge two maps, with ``over`` taking precedence for duplicate keys."""
    under, over = F.coalesce(under, F.create_map()), F.coalesce(over, F.create_map())
    return F.map_concat(
        F.map_filter(under, lambda key, _: ~F.map_contains_key(over, key)), over
    )


def collect_sorted_list(value: Column, *order_by: Column | str) -> Column:
    """Collect a group's non-null values into an array sorted by ``order_by``. Use only for groups of bounded size."""
    entry = F.when(value.isNotNull(), F.struct(*order_by, value.alias("list_value")))
    return F.sort_array(F.collect_list(entry))["list_value"]
