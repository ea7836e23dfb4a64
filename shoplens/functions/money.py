"""Money arithmetic.

Prices are DECIMAL(12,2) and quantities INT, so a line amount and any sum of amounts stay
exact decimals; results are turned into DOUBLE only at the end of a report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(price: str | Column = "price", quantity: str | Column = "quantity") -> Column:
    """Exact ``price * quantity``; NULL when either is NULL."""
    price = F.col(price) if isinstance(price, str) else price
    quantity = F.col(quantity) if isinstance(quantity, str) else quantity
    return price * quantity


def as_double(value: str | Column) -> Column:
    """Cast an exact amount to DOUBLE for output."""
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("double")

