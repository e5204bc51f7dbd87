"""CSV type inference using a type lattice, so partial results can be merged in any order.

Each field's compatible types are stored as a bitmask. A column's mask is the ``bit_and`` of its
fields' masks, and its inferred type is the first match in ``TYPES``. ``string`` always matches.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.text import decimal_comma, parse_integer

TYPES = ("bigint", "double", "boolean", "string")
DECIMAL_MARKS = (".", ",")

_TYPE_BITS = {data_type: 1 << index for index, data_type in enumerate(TYPES)}
ALL_TYPES_MASK = sum(_TYPE_BITS.values())
STRING_ONLY_MASK = _TYPE_BITS["string"]
NULLABLE_TYPES_MASK = ALL_TYPES_MASK - _TYPE_BITS["bigint"]


def allowed_types(field: Column, decimal_mark: Column) -> Column:
    """Return the bitmask of types compatible with the field. As in pandas, integers are not nullable.

    A decimal point is accepted regardless of ``decimal_mark``.
    """
    is_number = ((decimal_mark == ",") | ~field.contains(",")) & (
        F.abs(decimal_comma(field)) < math.inf
    )
    return (
        F.when(field.isNull(), NULLABLE_TYPES_MASK)
        .when(parse_integer(field).isNotNull(), ALL_TYPES_MASK - _TYPE_BITS["boolean"])
        .when(is_number, _TYPE_BITS["double"] + STRING_ONLY_MASK)
        .when(
            field.rlike(r"^(?i:true|false)\z"), _TYPE_BITS["boolean"] + STRING_ONLY_MASK
        )
        .otherwise(STRING_ONLY_MASK)
    )


def narrowest_type(mask: Column) -> Column:
    return F.coalesce(
        *(
            F.when(mask.bitwiseAND(bit) > 0, data_type)
            for data_type, bit in _TYPE_BITS.items()
        )
    )


def cast_field(field: Column, data_type: str) -> Column:
    """Cast the field to a type already known to be compatible, without revalidating it."""
    return (
        F.replace(field, F.lit(","), F.lit(".")) if data_type == "double" else field
    ).try_cast(data_type)


def typed_value(field: Column, column_type: Column) -> Column:
    """Build a struct with one field per type, e.g. ``double_value``; only the column's type is populated."""
    values = (
        F.when(column_type == t, cast_field(field, t)).alias(f"{t}_value")
        for t in TYPES
    )
    return F.struct(*values)
