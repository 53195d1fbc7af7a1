"""Money expressions: refunds, signed payments and unit prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one status text that marks a refund.  The match is exact: other case,
# trailing blanks and NULL are not refunds.
REFUND_STATUS = "refunded"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_refund(status: Column | str) -> Column:
    """True only for the exact refund status; NULL status gives False."""
    return F.coalesce(_col(status) == F.lit(REFUND_STATUS), F.lit(False))


def signed_payment(status: Column | str, total: Column | str) -> Column:
    """A group's summed payment, negated when the group is a refund."""
    return F.when(is_refund(status), -_col(total)).otherwise(_col(total))


def net_amount(amount: Column | str, status: Column | str) -> Column:
    """A row's contribution to net revenue: its payment, negated for refunds."""
    return F.when(is_refund(status), -_col(amount)).otherwise(_col(amount))


def unit_price(amount: Column | str, quantity: Column | str, integer_division: bool = False) -> Column:
    """Payment per unit.

    Decimal division keeps the cents (20.00 / 3 = 6.6666666666667); under
    ANSI mode a zero quantity fails the query rather than yielding NULL.
    `integer_division=True` truncates toward zero instead, as dividing
    whole-number amounts does.
    """
    a, q = _col(amount), _col(quantity)
    if integer_division:
        return (a.cast("bigint") / q).cast("bigint")
    return a / q
