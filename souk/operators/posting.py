"""Sale posting: price requests, allocate stock in call order, append sales, reduce stock.

A sale request is accepted when one inventory row of its product still
covers the quantity at the moment it is handled; acceptance lowers *every*
row of the product by the quantity, and a refusal consumes nothing. Because
all rows of a product fall together, a product's state is a single number,
the largest row stock. The decision for a request depends on every earlier
decision for the same product, so the fold is sequential per product and
parallel across products: rows are hash-partitioned by product, sorted by
(product, request_seq) within each partition, and walked by a streaming
Arrow-batched function that keeps only the current product's stock in memory.
A running sum of demand is not equivalent: with stock 10, requests 8, 5, 2
are accepted, refused, accepted.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.expressions import line_amount
from souk.functions.ranking import materialize
from souk.schema import SCHEMAS
from souk.session import fresh_run_folder
from souk.sources.parquet import table_path
from souk.tables import load

ALLOCATION_SCHEMA = "request_seq long, product_id long, quantity int, stock_before int, accepted boolean"

# Customer notices; the product name is inserted as stored (empty text when NULL).
CONFIRMED_PREFIX = "Thank you for your purchase. Your order for "
CONFIRMED_SUFFIX = " is confirmed."
UNAVAILABLE_PREFIX = "Thank you for your information. The product "
UNAVAILABLE_SUFFIX = " is not available at the moment."



def _fold_product(qty: np.ndarray, valid: np.ndarray, stock: int | None,
                  before: np.ndarray, before_ok: np.ndarray, accepted: np.ndarray) -> int | None:
    """Decide one product's requests in call order from ``stock``; return the stock left.

    A request without a quantity, or for a product without stock rows, is refused.
    """
    if stock is None:
        return None
    seen, taken = [], []
    for q, ok in zip(qty.tolist(), valid.tolist()):
        seen.append(stock)
        taken.append(ok and stock >= q)
        if taken[-1]:
            stock -= q
    before[:], before_ok[:], accepted[:] = seen, True, taken
    return stock


def fold_sorted_requests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk requests sorted by (product_id, request_seq) and decide each one.

    Input columns: request_seq, product_id, quantity, opening (the product's
    largest non-NULL row stock, NULL when it has none). State carries across
    batches of one partition, so a product's requests may span batches.
    """
    current, stock, started = None, None, False
    for pdf in batches:
        n = len(pdf)
        pid = pdf["product_id"].astype("Int64")
        pid_missing = pid.isna().to_numpy()
        pid_values = pid.to_numpy(dtype="int64", na_value=0)
        quantity = pdf["quantity"].astype("Int64")
        valid = ~quantity.isna().to_numpy()
        qty = quantity.to_numpy(dtype="int64", na_value=0)
        opening = pdf["opening"].astype("Int64")
        opening_missing = opening.isna().to_numpy()
        opening_values = opening.to_numpy(dtype="int64", na_value=0)
        before = np.zeros(n, dtype="int64")
        before_ok = np.zeros(n, dtype=bool)
        accepted = np.zeros(n, dtype=bool)
        # Segments of equal product id (NULL ids are their own rows and are refused).
        change = np.ones(n, dtype=bool)
        if n > 1:
            change[1:] = (pid_values[1:] != pid_values[:-1]) | pid_missing[1:] | pid_missing[:-1]
        starts = np.flatnonzero(change)
        ends = np.append(starts[1:], n)
        for a, b in zip(starts.tolist(), ends.tolist()):
            if pid_missing[a]:
                continue
            product = int(pid_values[a])
            if not started or product != current:
                current, started = product, True
                stock = None if opening_missing[a] else int(opening_values[a])
            stock = _fold_product(qty[a:b], valid[a:b], stock, before[a:b], before_ok[a:b], accepted[a:b])
        yield pd.DataFrame({
            "request_seq": pdf["request_seq"].to_numpy(),
            "product_id": pid,
            "quantity": quantity.astype("Int32"),
            "stock_before": pd.arrays.IntegerArray(before.astype("int32"), ~before_ok),
            "accepted": accepted,
        })


def opening_stock(inventory: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Per product: the largest non-NULL row stock (``opening``); only catalogue products if given."""
    stock = inventory.where(F.col("stock").isNotNull()).groupBy("product_id").agg(F.max("stock").alias("opening"))
    if products is not None:
        stock = stock.join(products.select("product_id"), "product_id", "left_semi")
    return stock


def allocate(requests: DataFrame, opening: DataFrame, partitions: int | None = None,
             order: tuple[str, ...] = ("request_seq",)) -> DataFrame:
    """Decide ``requests`` (request_seq, product_id, quantity) in ``order`` against per-product ``opening`` stock."""
    spark = requests.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    staged = requests.select("product_id", "quantity", *{"request_seq", *order}).join(opening, "product_id", "left")
    ordered = staged.repartition(n, "product_id").sortWithinPartitions("product_id", *order)
    return ordered.select("request_seq", "product_id", "quantity", "opening").mapInPandas(
        fold_sorted_requests, ALLOCATION_SCHEMA
    )




# ------------------------------------------------------------- queries


def price_requests(spark: SparkSession, path: str) -> DataFrame:
    """Each distinct request with its product's name, current list price and the sale amount."""
    t = load(spark, path)
    requests = t.sale_requests("product_id", "quantity")
    products = t.products.select("product_id", "product_name", "price")
    joined = requests.join(products, "product_id", "left")
    return joined.select(
        "request_seq", "product_id", "quantity", "product_name", "price",
        line_amount("quantity", "price").alias("total_sale"),
    )


PRICE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM sale_requests)
SELECT r.request_seq, r.product_id, r.quantity, p.product_name, p.price,
       CAST(CAST(r.quantity AS DECIMAL(18,0)) * p.price AS DECIMAL(18,2)) AS total_sale
FROM r LEFT JOIN products p ON p.product_id = r.product_id
"""


def allocate_stock(spark: SparkSession, path: str) -> DataFrame:
    """Every distinct request decided in call order per product; no key checks."""
    t = load(spark, path)
    return allocate(t.sale_requests("product_id", "quantity"), opening_stock(t.inventory))


# Reference for the allocation: a recursive walk through each product's requests in call order.
# ``walk`` holds one row per request with the stock before it and the decision.
ALLOCATION_WALK_CTES = """
r AS (SELECT DISTINCT request_seq, product_id, quantity FROM sale_requests),
op AS (SELECT product_id, max(stock) AS m FROM inventory WHERE stock IS NOT NULL GROUP BY 1),
q AS (SELECT r.request_seq, r.product_id, r.quantity, op.m AS opening,
             row_number() OVER (PARTITION BY r.product_id ORDER BY r.request_seq) AS rn
      FROM r LEFT JOIN op ON op.product_id = r.product_id),
walk AS (
  SELECT request_seq, product_id, quantity, rn, opening AS before,
         (quantity IS NOT NULL AND opening IS NOT NULL AND opening >= quantity) AS acc,
         CASE WHEN quantity IS NOT NULL AND opening IS NOT NULL AND opening >= quantity
              THEN opening - quantity ELSE opening END AS after
  FROM q WHERE rn = 1
  UNION ALL
  SELECT q.request_seq, q.product_id, q.quantity, q.rn, w.after,
         (q.quantity IS NOT NULL AND w.after IS NOT NULL AND w.after >= q.quantity),
         CASE WHEN q.quantity IS NOT NULL AND w.after IS NOT NULL AND w.after >= q.quantity
              THEN w.after - q.quantity ELSE w.after END
  FROM walk w JOIN q ON q.product_id IS NOT DISTINCT FROM w.product_id AND q.rn = w.rn + 1
)"""

ALLOCATE_STOCK_SQL = f"""
WITH RECURSIVE {ALLOCATION_WALK_CTES}
SELECT request_seq, product_id, quantity, CAST(before AS INTEGER) AS stock_before, acc AS accepted FROM walk
"""


def accepted_sales(allocated: DataFrame, requests: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted requests as the appended order header and priced line (one row each)."""
    accepted = allocated.where(F.col("accepted")).select("request_seq")
    rows = requests.join(accepted, "request_seq").join(
        products.select("product_id", F.col("price").alias("price_per_unit")), "product_id", "left"
    )
    return rows.select(
        "order_id",
        F.col("request_date").alias("order_date"),
        "customer_id",
        "seller_id",
        F.lit(None).cast("string").alias("order_status"),
        "order_item_id",
        "product_id",
        "quantity",
        "price_per_unit",
        line_amount("quantity", "price_per_unit").alias("total_sale"),
    )


def append_sales(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Turn accepted requests (as allocated) into new order headers and priced order lines, and store both.

    The rows to append are written to ``market_orders.parquet`` and
    ``order_items.parquet`` under the run folder ``out``; the input stays as it is.
    """
    run = out or fresh_run_folder(spark, "append_sales")
    t = load(spark, path)
    requests = t.sale_requests()
    allocated = allocate(requests, opening_stock(t.inventory))
    accepted_sales(allocated, requests, t.products).write.parquet(os.path.join(run, "sales"))
    sales = spark.read.parquet(os.path.join(run, "sales"))
    for table in ("market_orders", "order_items"):
        sales.select(*SCHEMAS[table].names).write.parquet(table_path(run, table))
    return sales


APPEND_SALES_SQL = f"""
WITH RECURSIVE {ALLOCATION_WALK_CTES},
a AS (SELECT request_seq FROM walk WHERE acc),
rq AS (SELECT DISTINCT * FROM sale_requests)
SELECT rq.order_id, rq.request_date AS order_date, rq.customer_id, rq.seller_id, CAST(NULL AS VARCHAR) AS order_status,
       rq.order_item_id, rq.product_id, rq.quantity, p.price AS price_per_unit,
       CAST(CAST(rq.quantity AS DECIMAL(18,0)) * p.price AS DECIMAL(18,2)) AS total_sale
FROM rq JOIN a ON a.request_seq = rq.request_seq LEFT JOIN products p ON p.product_id = rq.product_id
"""


def reduce_inventory(inventory: DataFrame, allocated: DataFrame) -> DataFrame:
    """The inventory after the accepted units: every row of a product falls by the product's total."""
    taken = allocated.where(F.col("accepted")).groupBy("product_id").agg(F.sum("quantity").alias("taken"))
    joined = inventory.join(taken, "product_id", "left")
    return joined.select(
        "inventory_id", "product_id",
        (F.col("stock") - F.coalesce(F.col("taken"), F.lit(0))).cast("int").alias("stock"),
        "warehouse_id", "last_stock_date",
    )


def decrement_inventory(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the inventory snapshot after all accepted requests (as allocated); the input is not changed.

    The snapshot lies in ``inventory.parquet`` under the run folder ``out``.
    """
    run = out or fresh_run_folder(spark, "decrement_inventory")
    t = load(spark, path)
    allocated = allocate(t.sale_requests("product_id", "quantity"), opening_stock(t.inventory))
    reduce_inventory(t.inventory, allocated).write.parquet(table_path(run, "inventory"))
    return spark.read.parquet(table_path(run, "inventory"))


DECREMENT_INVENTORY_SQL = f"""
WITH RECURSIVE {ALLOCATION_WALK_CTES},
tk AS (SELECT product_id, sum(quantity) AS taken FROM walk WHERE acc GROUP BY 1)
SELECT i.inventory_id, i.product_id, CAST(i.stock - coalesce(tk.taken, 0) AS INTEGER) AS stock, i.warehouse_id,
       i.last_stock_date
FROM inventory i LEFT JOIN tk ON tk.product_id = i.product_id
"""


def notice(status, product_name) -> F.Column:
    """The customer notice for an outcome: confirmation, unavailability, or NULL otherwise."""
    name = F.coalesce(product_name, F.lit(""))
    return (
        F.when(status == "accepted", F.concat(F.lit(CONFIRMED_PREFIX), name, F.lit(CONFIRMED_SUFFIX)))
        .when(status == "unavailable", F.concat(F.lit(UNAVAILABLE_PREFIX), name, F.lit(UNAVAILABLE_SUFFIX)))
    )


def sale_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Each distinct request's status (accepted/unavailable, as allocated) and customer notice."""
    t = load(spark, path)
    requests = t.sale_requests("product_id", "quantity")
    allocated = allocate(requests, opening_stock(t.inventory))
    named = allocated.join(t.sale_requests("order_id").select("request_seq", "order_id"), "request_seq").join(
        t.products.select("product_id", "product_name"), "product_id", "left"
    )
    status = F.when(F.col("accepted"), "accepted").otherwise("unavailable")
    return named.select(
        "request_seq", "order_id", "product_name", status.alias("status"), notice(status, F.col("product_name")).alias(
            "message"
        ),
    )


SALE_OUTCOMES_SQL = f"""
WITH RECURSIVE {ALLOCATION_WALK_CTES},
rq AS (SELECT DISTINCT request_seq, order_id FROM sale_requests)
SELECT w.request_seq, rq.order_id, p.product_name, CASE WHEN w.acc THEN 'accepted' ELSE 'unavailable' END AS status,
       CASE WHEN w.acc THEN '{CONFIRMED_PREFIX}' || coalesce(p.product_name, '') || '{CONFIRMED_SUFFIX}'
            ELSE '{UNAVAILABLE_PREFIX}' || coalesce(p.product_name, '') || '{UNAVAILABLE_SUFFIX}' END AS message
FROM walk w JOIN rq ON rq.request_seq = w.request_seq LEFT JOIN products p ON p.product_id = w.product_id
"""


# ------------------------------------------------------- full posting decision


def with_taken_keys(requests: DataFrame, taken_order_ids: DataFrame, taken_item_ids: DataFrame,
                    order: tuple[str, ...] = ("request_seq",)) -> DataFrame:
    """Add ``taken``: whether a request's order id or line id was used before it.

    Ids in ``taken_*`` (one column each) were; so were those of earlier requests in
    ``order``, whatever became of them. NULL ids are never taken.
    """
    place = F.struct(*order)
    owner_o = requests.groupBy("order_id").agg(F.min(place).alias("_owner_o"))
    owner_i = requests.groupBy("order_item_id").agg(F.min(place).alias("_owner_i"))
    taken_o = taken_order_ids.toDF("order_id").distinct().withColumn("_taken_o", F.lit(True))
    taken_i = taken_item_ids.toDF("order_item_id").distinct().withColumn("_taken_i", F.lit(True))
    flagged = (
        requests.join(owner_o, "order_id", "left").join(owner_i, "order_item_id", "left")
        .join(taken_o, "order_id", "left").join(taken_i, "order_item_id", "left")
    )
    taken = F.coalesce("_taken_o", F.lit(False)) | F.coalesce("_taken_i", F.lit(False))
    for owner in ("_owner_o", "_owner_i"):
        taken = taken | F.coalesce(place > F.col(owner), F.lit(False))
    return flagged.withColumn("taken", taken).drop("_owner_o", "_owner_i", "_taken_o", "_taken_i")


def decide_requests(requests: DataFrame, customer_ids: DataFrame, seller_ids: DataFrame, products: DataFrame,
                    opening: DataFrame, order: tuple[str, ...] = ("request_seq",)) -> DataFrame:
    """Decide distinct sale requests in ``order``, with key checks first, then stock allocation.

    * ``duplicate_key``: the request is marked ``taken`` (see ``with_taken_keys``);
    * ``invalid_reference``: a non-NULL customer or seller id is unknown;
    * otherwise ``accepted`` or ``unavailable`` from the stock fold over the
      remaining requests against ``opening`` (product_id, opening).

    ``customer_ids`` and ``seller_ids`` hold each id once.

    Returns one row per request with the outcome columns and what the appended
    rows need: request_date, received_at, customer_id, seller_id, order_item_id, price,
    stock_before, status, total_sale, message.
    """
    known_c = customer_ids.toDF("customer_id").withColumn("_known_c", F.lit(True))
    known_s = seller_ids.toDF("seller_id").withColumn("_known_s", F.lit(True))
    flagged = requests.join(known_c, "customer_id", "left").join(known_s, "seller_id", "left")
    invalid = (F.col("customer_id").isNotNull() & F.col("_known_c").isNull()) | (
        F.col("seller_id").isNotNull() & F.col("_known_s").isNull()
    )
    checked = flagged.withColumn(
        "_check", F.when(F.col("taken"), "duplicate_key").when(invalid, "invalid_reference")
    ).drop("taken", "_known_c", "_known_s")
    # Both the stock fold and the final join read the checked requests: store them once.
    checked = materialize(checked)
    allocated = allocate(checked.where(F.col("_check").isNull()), opening, order=order).select(
        "request_seq", "stock_before", "accepted"
    )
    decided = checked.join(allocated, "request_seq", "left")
    status = F.coalesce(F.col("_check"), F.when(F.col("accepted"), "accepted").otherwise("unavailable"))
    priced = decided.withColumn("status", status).join(
        products.select("product_id", "product_name", "price"), "product_id", "left"
    )
    return priced.select(
        "request_seq", "order_id", "product_id", "product_name", "quantity", "status",
        F.when(F.col("status") == "accepted", line_amount("quantity", "price")).alias("total_sale"),
        notice(F.col("status"), F.col("product_name")).alias("message"),
        "request_date", "received_at", "customer_id", "seller_id", "order_item_id", "price", "stock_before",
    )


OUTCOME_COLUMNS = ["request_seq", "order_id", "product_id", "product_name", "quantity", "status", "total_sale",
                   "message"]


def appended_orders(decisions: DataFrame, *more: str) -> DataFrame:
    """Order headers appended for accepted requests: NULL status, dated the request day; ``more`` columns follow."""
    return decisions.where(F.col("status") == "accepted").select(
        "order_id", F.col("request_date").alias("order_date"), "customer_id", "seller_id",
        F.lit(None).cast("string").alias("order_status"), *more,
    )


def appended_lines(decisions: DataFrame, *more: str) -> DataFrame:
    """Order lines appended for accepted requests, at the product's list price; ``more`` columns follow."""
    return decisions.where(F.col("status") == "accepted").select(
        "order_item_id", "order_id", "product_id", "quantity", F.col("price").alias("price_per_unit"), *more
    )


def first_crossings(decisions: DataFrame, inventory: DataFrame, opening: DataFrame, below: int) -> DataFrame:
    """Per inventory row, the first accepted request that takes it from >= ``below`` to under it.

    Every row of a product falls by the same amount, so a row's stock before
    a request is its opening stock minus (product opening - product stock
    before). ``opening`` is the product's opening largest row stock. The join
    is by product against the few inventory rows (warehouses) of that product.
    """
    rows = inventory.where(F.col("stock").isNotNull()).select(
        "inventory_id", "product_id", F.col("stock").alias("row_open")
    ).join(opening.withColumnRenamed("opening", "product_open"), "product_id")
    accepted = decisions.where(F.col("status") == "accepted").select(
        "product_id", "request_seq", "quantity", "stock_before"
    )
    row_before = F.col("row_open") - F.col("product_open") + F.col("stock_before")
    crossed = rows.join(accepted, "product_id").where(
        (row_before >= below) & (row_before - F.col("quantity") < below)
    )
    return crossed.groupBy("inventory_id").agg(F.min("request_seq").alias("alert_seq"))


def low_stock_rows(inventory: DataFrame, closing: DataFrame, crossings: DataFrame, below: int) -> DataFrame:
    """Inventory rows whose closing stock is under ``below``, with the request that first crossed it."""
    rows = inventory.where(F.col("stock").isNotNull()).join(closing, "inventory_id")
    low = rows.where(F.col("closing_stock") < below).join(crossings, "inventory_id", "left")
    return low.select(
        "inventory_id", "product_id", "warehouse_id", F.col("stock").alias("opening_stock"),
        F.col("closing_stock").cast("int"),
        F.when(F.col("stock") >= below, F.col("alert_seq")).cast("bigint").alias("alert_seq"),
    )


def post_sales_decisions(spark: SparkSession, path: str) -> DataFrame:
    """The full posting decision over the whole request feed against the stored tables."""
    t = load(spark, path)
    products = t.products
    return decide_requests(
        with_taken_keys(t.sale_requests(), t.raw("market_orders").select("order_id"), t.raw("order_items").select("order_item_id")),
        t.customers.select("customer_id"),
        t.sellers.select("seller_id"),
        products,
        opening_stock(t.inventory, products),
    )


def posting_walk_ctes(source: str) -> str:
    """Recursive walk over the request rows of ``source`` (request_seq, product_id, quantity)."""
    return f"""
op AS (SELECT product_id, max(stock) AS m FROM inventory
       WHERE stock IS NOT NULL AND product_id IN (SELECT product_id FROM products) GROUP BY 1),
q AS (SELECT r.request_seq, r.product_id, r.quantity, op.m AS opening,
             row_number() OVER (PARTITION BY r.product_id ORDER BY r.request_seq) AS rn
      FROM {source} r LEFT JOIN op ON op.product_id = r.product_id),
walk AS (
  SELECT request_seq, product_id, quantity, rn, opening AS before,
         (quantity IS NOT NULL AND opening IS NOT NULL AND opening >= quantity) AS acc,
         CASE WHEN quantity IS NOT NULL AND opening IS NOT NULL AND opening >= quantity
              THEN opening - quantity ELSE opening END AS after
  FROM q WHERE rn = 1
  UNION ALL
  SELECT q.request_seq, q.product_id, q.quantity, q.rn, w.after,
         (q.quantity IS NOT NULL AND w.after IS NOT NULL AND w.after >= q.quantity),
         CASE WHEN q.quantity IS NOT NULL AND w.after IS NOT NULL AND w.after >= q.quantity
              THEN w.after - q.quantity ELSE w.after END
  FROM walk w JOIN q ON q.product_id IS NOT DISTINCT FROM w.product_id AND q.rn = w.rn + 1
)"""


# Requests with their key-check result; ``el`` holds the ones that reach allocation.
POSTING_CHECK_CTES = """
rq AS (SELECT DISTINCT * FROM sale_requests),
own AS (SELECT request_seq,
          (order_id IN (SELECT order_id FROM market_orders)
           OR order_item_id IN (SELECT order_item_id FROM order_items)
           OR request_seq > min(request_seq) OVER (PARTITION BY order_id)
           OR request_seq > min(request_seq) OVER (PARTITION BY order_item_id)) AS dup,
          ((customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers))
           OR (seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers))) AS inv
        FROM rq),
el AS (SELECT rq.request_seq, rq.product_id, rq.quantity FROM rq JOIN own USING (request_seq)
       WHERE NOT own.dup AND NOT own.inv)"""

POST_SALES_SQL = f"""
WITH RECURSIVE {POSTING_CHECK_CTES}, {posting_walk_ctes('el')},
d AS (SELECT rq.request_seq, rq.order_id, rq.product_id, p.product_name, rq.quantity,
             CASE WHEN own.dup THEN 'duplicate_key' WHEN own.inv THEN 'invalid_reference'
                  WHEN w.acc THEN 'accepted' ELSE 'unavailable' END AS status, p.price
      FROM rq JOIN own USING (request_seq) LEFT JOIN walk w ON w.request_seq = rq.request_seq
      LEFT JOIN products p ON p.product_id = rq.product_id)
SELECT request_seq, order_id, product_id, product_name, quantity, status,
       CASE WHEN status = 'accepted' THEN CAST(CAST(quantity AS DECIMAL(18,0)) * price AS DECIMAL(18,2)) END
         AS total_sale,
       CASE WHEN status = 'accepted' THEN '{CONFIRMED_PREFIX}' || coalesce(product_name, '') || '{CONFIRMED_SUFFIX}'
            WHEN status = 'unavailable'
              THEN '{UNAVAILABLE_PREFIX}' || coalesce(product_name, '') || '{UNAVAILABLE_SUFFIX}' END AS message
FROM d
"""

# Low-stock rows after posting the whole feed, with the first crossing request (below = 10).
STREAM_LOW_STOCK_ALERTS_SQL = f"""
WITH RECURSIVE {POSTING_CHECK_CTES}, {posting_walk_ctes('el')},
rows AS (SELECT i.inventory_id, i.product_id, i.warehouse_id, i.stock, op.m FROM inventory i
         LEFT JOIN op ON op.product_id = i.product_id WHERE i.stock IS NOT NULL),
tk AS (SELECT product_id, sum(quantity) AS taken FROM walk WHERE acc GROUP BY 1),
cr AS (SELECT rows.inventory_id, min(w.request_seq) AS seq FROM rows JOIN walk w ON w.product_id = rows.product_id
       WHERE w.acc AND rows.stock - rows.m + w.before >= 10 AND rows.stock - rows.m + w.before - w.quantity < 10
       GROUP BY 1)
SELECT rows.inventory_id, rows.product_id, rows.warehouse_id, rows.stock AS opening_stock,
       CAST(rows.stock - coalesce(tk.taken, 0) AS INTEGER) AS closing_stock,
       CASE WHEN rows.stock >= 10 THEN cr.seq END AS alert_seq
FROM rows LEFT JOIN tk ON tk.product_id = rows.product_id LEFT JOIN cr ON cr.inventory_id = rows.inventory_id
WHERE rows.stock - coalesce(tk.taken, 0) < 10
"""
