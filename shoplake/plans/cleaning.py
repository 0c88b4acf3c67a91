"""Clean order lines: the rows every sales report starts from.

A clean line is a distinct row of ``order_lines`` (all seven columns compared,
NULL equal to NULL) with a product, a quantity and an order date that parses
as a calendar date. Filters run before the de-duplication, so the shuffle
carries only rows that can be clean, and the NULL checks reach the Parquet
scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import parse_day, parse_int_code
from shoplake.operators import distinct_rows


CLEAN_MARKER = "order_day"


def clean_order_lines(
    order_lines: DataFrame,
    cluster_by: Sequence[str] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Clean lines with their seven columns plus ``order_day`` (the parsed date).

    ``cluster_by`` (for instance ``["order_id"]``) partitions the rows on
    those columns for the de-duplication, so a following grouping on them
    needs no second shuffle.

    ``columns`` asks for the distinct values of these columns among the clean
    lines. Copies of a line have the same ones, so nothing else of it is moved
    or held.

    Lines that are already clean (they carry ``order_day``, as this function's
    output does) are returned as they are. A job therefore cleans once,
    for instance into a table of clean lines, and passes that to every
    report, instead of de-duplicating the whole table again per report.
    """
    if CLEAN_MARKER in order_lines.columns:
        return order_lines if columns is None else distinct_rows(order_lines.select(*columns), cluster_by)
    # The date is parsed once; it is a function of order_date, so carrying it
    # through the de-duplication does not change which rows are distinct.
    usable = (
        order_lines.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
        .withColumn("order_day", parse_day("order_date"))
        .where(F.col("order_day").isNotNull())
    )
    return distinct_rows(usable if columns is None else usable.select(*columns), cluster_by)


def product_departments(products: DataFrame) -> DataFrame:
    """(product_id, department_id, aisle_id) with the codes converted to INT.

    Products rows that repeat exactly count once; product ids are unique once
    copies are removed.
    """
    return distinct_rows(products).select(
        "product_id",
        parse_int_code("department_id").alias("department_id"),
        parse_int_code("aisle_id").alias("aisle_id"),
    )
