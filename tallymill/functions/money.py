"""Price parsing and currency conversion. All arithmetic is decimal, so sums do not depend on row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed exchange rate, in dollars per euro.
USD_PER_EUR = Decimal("1.2")

MONEY = "decimal(38,5)"

_FIRST_TWO_DIGIT_RUNS = "(?s)^[^0-9]*+([0-9]*+)[^0-9]*+([0-9]*+).*"
_SIGN_THEN_AMOUNT = r"(?s)^.[0-9]{1,6}(?:\.[0-9]{1,2})?\z"


def parse_price_amount(text: Column) -> Column:
    """Parse the first two digit runs as the integer and fractional parts: ``22$75¢`` is 22.75.

    Signs and thousands separators are not supported, so ``$1,234.56`` parses as 1.234.
    """
    return F.regexp_replace(text, _FIRST_TWO_DIGIT_RUNS, "$1.$2").try_cast(
        "decimal(18,4)"
    )


def parse_price_currency(text: Column) -> Column:
    """Return ``usd`` if the text contains ``$`` or "usd" (any case), and ``eur`` for other non-null text."""
    return F.when(text.rlike(r"\$|(?i:usd)"), "usd").when(text.isNotNull(), "eur")


def to_usd(amount: Column, currency: Column, rate: Decimal = USD_PER_EUR) -> Column:
    """Convert the amount to USD, treating any currency other than ``usd`` as EUR."""
    return amount * F.when(currency == "usd", Decimal(1)).otherwise(rate)


def catalog_price_usd(text: Column, rate: Decimal = USD_PER_EUR) -> Column:
    """Convert a catalogue price (one currency symbol, then an amount up to 999999.99) to USD."""
    amount = F.when(
        text.rlike(_SIGN_THEN_AMOUNT), F.substr(text, F.lit(2)).try_cast("decimal(8,2)")
    )
    return to_usd(amount, F.when(text.startswith("$"), "usd"), rate).cast(
        "decimal(12,3)"
    )
