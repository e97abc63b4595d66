"""Revenue aggregation that is independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, rint, try_sum, when

_FACTOR_DECIMAL_TYPE = "decimal(18,9)"


def exact_product(units: Column, price: Column) -> Column:
    """Multiply units by price as decimals; return null if either exceeds nine integer or fractional digits."""
    return _as_decimal(units) * _as_decimal(price)


def sum_revenue(exact_amount: Column, approx_amount: Column) -> Column:
    """Sum revenue as a double, given each row's `exact_product` and its floating-point product.

    Amounts are summed as decimals, so equal totals tie exactly. Only the rare amounts that
    do not fit the decimal type fall back to double arithmetic.
    """
    fallback_sum = F.sum(when(exact_amount.isNull(), approx_amount).otherwise(0.0))
    return coalesce(
        try_sum(exact_amount).cast("double") + fallback_sum, F.sum(approx_amount)
    )


def _as_decimal(number: Column) -> Column:
    is_exact = (F.abs(number) < 1e9) & (rint(number * 1e9) / 1e9 == number)
    return when(is_exact, number.try_cast(_FACTOR_DECIMAL_TYPE))
