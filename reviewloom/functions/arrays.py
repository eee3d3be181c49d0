"""Array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    collect_list,
    concat,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)


def or_empty(items: Column | str) -> Column:
    """Coalesce a null array to an empty array."""
    return coalesce(items, array())


def size_or_zero(items: Column | str) -> Column:
    """Return the array size, including null elements, or 0 for a null array."""
    return coalesce(array_size(items), lit(0))


def element_at_or_null(items: Column, position: Column) -> Column:
    """Return the element at a 1-based position, or null if it is out of bounds."""
    return when(position > 0, try_element_at(items, position))


def shift_array(items: Column, offset: int) -> Column:
    """Shift a string array so that index `i` holds `items[i + offset]`, padding with ''."""
    padding = array_repeat(lit(""), abs(offset))
    return F.slice(
        concat(padding, items, padding), abs(offset) + offset + 1, size(items)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it in a lambda."""
    return transform(array(value), func)[0]


def deduplicate_by_field(items: Column, field: str) -> Column:
    """Keep the first struct for each non-null value of `field`, preserving order.

    Uses sort-based deduplication for performance.
    """
    keyed_items = transform(
        items,
        lambda item, index: struct(
            item[field].alias("key"), struct(index, item.alias("item")).alias("placed")
        ),
    )

    def drop_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda row, index: ~row.key.eqNullSafe(
                element_at_or_null(sorted_items, index).key
            ),
        )

    return sort_array(
        bind_once(sort_array(keyed_items), drop_adjacent_duplicates)["placed"]
    )["item"]


def collect_in_order(value: Column, order_by: str) -> Column:
    """Collect a group's values into an array sorted by `order_by`. Group size must be bounded."""
    return sort_array(collect_list(struct(order_by, value.alias("item"))))["item"]
