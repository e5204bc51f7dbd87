"""Content hashing. SHA-3 uses a Python UDF because Spark lacks it; the rest uses native expressions."""

from __future__ import annotations

import hashlib
from functools import reduce
from operator import mul

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Wide enough for the product of 64 factors of at most 16.
KEY_DIGITS = 80

# Spark's maximum precision is 38 digits, so keys are stored as ten-digit limbs, least significant first.
# A limb can be multiplied by seven factors at once and stay under 2 ** 63, even with a carry.
_LIMB_DIGITS, _FACTORS_AT_ONCE = 10, 7
_LIMB_BASE = 10**_LIMB_DIGITS


def sha3_256(content: Column) -> Column:
    """Return the lowercase hex SHA3-256 digest of a binary column."""

    @F.arrow_udf(StringType())
    def digest(contents: pa.Array) -> pa.Array:
        digests = [
            hashlib.sha3_256(item.as_buffer()).hexdigest() if item.is_valid else None
            for item in contents
        ]
        return pa.array(digests, pa.string())

    return digest(content)


def _carry(number: Column) -> Column:
    return F.call_function("div", number, F.lit(_LIMB_BASE))


def _multiply_limbs(limbs: Column, factor: Column) -> Column:
    """Multiply by ``factor``, carrying one limb only; limbs may exceed the base until the final conversion."""
    return F.transform(
        limbs,
        lambda limb, i: limb * factor % _LIMB_BASE
        + _carry(F.zeroifnull(F.get(limbs, i - 1)) * factor),
    )


def _limbs_to_string(limbs: Column) -> Column:
    def prepend_limb(acc: Column, limb: Column) -> Column:
        value = limb + acc.carry
        digits = F.lpad((value % _LIMB_BASE).cast("string"), _LIMB_DIGITS, "0")
        return F.struct(
            _carry(value).alias("carry"), F.concat(digits, acc.text).alias("text")
        )

    return F.aggregate(
        limbs, F.expr("struct(0L AS carry, '' AS text)"), prepend_limb
    ).text


def hex_product_key(digest: Column) -> Column:
    """Compute the exact product of (digit + 1) over a hex digest, zero-padded to sort lexicographically.

    Return null unless the input is 1 to 64 lowercase hex digits.
    """

    def multiply_digits(chunk: Column) -> Column:
        digits = (
            F.shiftright(chunk, 4 * n).bitwiseAND(15) for n in range(_FACTORS_AT_ONCE)
        )
        return reduce(mul, (digit + 1 for digit in digits))

    chunks = F.regexp_extract_all(digest, F.lit(f".{{1,{_FACTORS_AT_ONCE}}}"), 0)
    chunks = F.transform(chunks, lambda chunk: F.conv(chunk, 16, 10).cast("bigint"))
    initial_limbs = F.lit([1] + [0] * (KEY_DIGITS // _LIMB_DIGITS - 1)).cast(
        "array<bigint>"
    )
    product = F.aggregate(
        F.transform(chunks, multiply_digits),
        initial_limbs,
        _multiply_limbs,
        _limbs_to_string,
    )
    return F.when(digest.rlike(r"^[0-9a-f]{1,64}\z"), product)
