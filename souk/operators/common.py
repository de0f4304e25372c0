"""Building blocks shared by the report modules.

Spark side: the distinct order lines joined to their order headers, and the
customer name expression. SQL side: the pieces the reference queries of each
report (DuckDB dialect, over the tables as landed) are written with, so each
query's test states its result independently of the Spark code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from souk.tables import RetailTables


def order_lines(t: RetailTables, *order_columns: str, line_columns: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Distinct lines inner-joined to their distinct order headers on ``order_id``.

    Both sides arrive hash-partitioned by ``order_id`` from their dedup, so the
    sort-merge join adds no exchange. Carries ``total_sale`` per line.
    """
    lines = t.lines("order_id", *line_columns)
    orders = t.orders(*order_columns)
    return lines.join(orders, "order_id")


# ---------------------------------------------------------------- SQL pieces

# Distinct copies of the fact tables; ``amt`` is the line amount.
DISTINCT_FACTS = """
o AS (SELECT DISTINCT * FROM market_orders),
l AS (SELECT DISTINCT *, CAST(CAST(quantity AS DECIMAL(18,0)) * price_per_unit AS DECIMAL(18,2)) AS amt
      FROM order_items),
pay AS (SELECT DISTINCT * FROM payments),
sh AS (SELECT DISTINCT * FROM shipments)"""


def sql_name(alias: str = "c") -> str:
    """First name, a space, last name, NULL parts empty."""
    return f"concat(coalesce({alias}.first_name, ''), ' ', coalesce({alias}.last_name, ''))"


def sql_ratio(num: str, den: str, num_scale: int = 2, den_scale: int = 2, times: int = 1) -> str:
    """``times * num / den`` rounded half away from zero to 2 decimals, exactly, in DuckDB.

    Works on integers (HUGEINT) so DuckDB's double division never enters.
    """
    p = f"(CAST(round(({num}) * {10 ** num_scale}) AS HUGEINT) * {times * 10 ** (2 + den_scale)})"
    q = f"(CAST(round(({den}) * {10 ** den_scale}) AS HUGEINT) * {10 ** num_scale})"
    k = f"((2 * abs({p}) + abs({q})) // (2 * abs({q})))"
    return (
        f"CASE WHEN {q} = 0 THEN NULL ELSE "
        f"CAST(CAST(sign({p}) * sign({q}) * {k} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END"
    )
