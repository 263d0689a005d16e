"""Purchase records from a CSV log with a (possibly repeated) header line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.text import double_or_null, split_keep

SALES_COLUMNS = ["transaction_id", "customer_id", "item_id", "amount_paid"]


def purchase_rows(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed ``transaction_id, customer_id, item_id, amount_paid`` rows.
    Header lines and lines with fewer than 4 fields give no row; the amount
    is null when empty or not a number."""
    header = ",".join(SALES_COLUMNS)
    f = split_keep(F.col(value), ",")
    return (lines.where((F.col(value) != header) & (F.size(f) >= 4))
            .select(F.get(f, 0).alias("transaction_id"), F.get(f, 1).alias("customer_id"),
                    F.get(f, 2).alias("item_id"), double_or_null(F.get(f, 3)).alias("amount_paid")))


def customer_spend(sales: DataFrame) -> DataFrame:
    """``customer_id, purchases, amount_total`` (refunds subtract; null when
    every amount is null). Partial sums per task keep a hot customer cheap."""
    return sales.groupBy("customer_id").agg(F.count("*").alias("purchases"),
                                            F.sum("amount_paid").alias("amount_total"))
