"""Sales reports over the gold star schema.

Every report is a lazy DataFrame over ``fact_sales`` and the dimensions. Aggregations
are decomposable (sums, counts, min/max) or exact distinct counts, so Spark combines
them map-side before the shuffle and a hot customer or product only costs one partial
row per task.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import age_band, age_in_years
from tessera.operators.lookup import left_lookup
from tessera.plans.gold import Gold, gold_from_bronze, warehouse_sql


_PART_LINES = 250_000
#: Spark writes up to this many parts of a shuffle without sorting them in memory.
_MOST_PARTS = 200


def _month(c: str):
    return F.trunc(F.col(c), "month")


def _ratio(num, den):
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    return F.when(den != F.lit(0), num.cast("double") / den.cast("double"))


def _with_customer(g: Gold, cols: list[str]) -> DataFrame:
    c = g.dim_customers.select(F.col("customer_key").alias("_ck"), *cols)
    return left_lookup(g.fact_sales, c, "customer_key", "_ck", g.customer_rows).drop("_ck")


def _with_product(g: Gold, cols: list[str]) -> DataFrame:
    p = g.dim_products.select(F.col("product_key").alias("_pk"), *cols)
    return left_lookup(g.fact_sales, p, "product_key", "_pk", g.product_rows).drop("_pk")


def monthly_sales(g: Gold) -> DataFrame:
    """Lines, orders, customers, quantity and revenue per calendar month of order date."""
    f = g.fact_sales.where(F.col("order_date").isNotNull())
    return f.groupBy(_month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_number").alias("orders"),
        F.countDistinct("customer_key").alias("customers"),
        F.sum("quantity").alias("quantity"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("revenue"),
    )


MONTHLY_SALES_SQL = warehouse_sql("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines, count(DISTINCT order_number) AS orders,
  count(DISTINCT customer_key) AS customers, sum(quantity) AS quantity, coalesce(sum(sales_amount), 0) AS revenue
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1""")


def daily_sales(g: Gold) -> DataFrame:
    """Per order date: lines, orders, customers, quantity, revenue and mean price."""
    f = g.fact_sales.where(F.col("order_date").isNotNull())
    return f.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_number").alias("orders"),
        F.countDistinct("customer_key").alias("customers"),
        F.sum("quantity").alias("quantity"),
        F.sum("sales_amount").alias("revenue"),
        F.avg("price").alias("avg_price"),
    )


DAILY_SALES_SQL = warehouse_sql("""
SELECT order_date, count(*) AS lines, count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
  sum(quantity) AS quantity, sum(sales_amount) AS revenue, avg(price) AS avg_price
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1""")


def sales_by_country_year(g: Gold) -> DataFrame:
    """Orders, customers, quantity and revenue per customer country and order year."""
    f = _with_customer(g, ["country"])
    return f.groupBy("country", F.year("order_date").alias("year")).agg(
        F.countDistinct("order_number").alias("orders"),
        F.countDistinct("customer_key").alias("customers"),
        F.sum("quantity").alias("quantity"),
        F.sum("sales_amount").alias("revenue"),
    )


SALES_BY_COUNTRY_YEAR_SQL = warehouse_sql("""
SELECT c.country, CAST(year(f.order_date) AS INTEGER) AS year, count(DISTINCT f.order_number) AS orders,
  count(DISTINCT f.customer_key) AS customers, sum(f.quantity) AS quantity, sum(f.sales_amount) AS revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2""")


def sales_by_category(g: Gold) -> DataFrame:
    """Lines, quantity, revenue and distinct products per category, sub-category, year."""
    f = _with_product(g, ["category", "sub_category"])
    return f.groupBy("category", "sub_category", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("sales_amount").alias("revenue"),
        F.countDistinct("product_key").alias("products"),
    )


SALES_BY_CATEGORY_SQL = warehouse_sql("""
SELECT p.category, p.sub_category, CAST(year(f.order_date) AS INTEGER) AS year, count(*) AS lines,
  sum(f.quantity) AS quantity, sum(f.sales_amount) AS revenue, count(DISTINCT f.product_key) AS products
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2, 3""")


def product_line_share(g: Gold) -> DataFrame:
    """Revenue per product line and order year, and its share of the year's revenue."""
    f = _with_product(g, ["product_line"]).where(F.col("order_date").isNotNull())
    per_line = f.groupBy(F.year("order_date").alias("year"), "product_line").agg(
        F.sum("sales_amount").alias("revenue")
    )
    # Few rows per year after the aggregation, so the per-year window is small.
    total = F.sum("revenue").over(Window.partitionBy("year"))
    return per_line.withColumn("share", _ratio(F.col("revenue"), total))


PRODUCT_LINE_SHARE_SQL = warehouse_sql("""
, per_line AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS year, p.product_line, sum(f.sales_amount) AS revenue
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT year, product_line, revenue,
  CASE WHEN sum(revenue) OVER (PARTITION BY year) <> 0
    THEN revenue::DOUBLE / sum(revenue) OVER (PARTITION BY year) END AS share
FROM per_line""")


def _monthly_revenue(g: Gold) -> DataFrame:
    f = g.fact_sales.where(F.col("order_date").isNotNull())
    return f.groupBy(_month("order_date").alias("month")).agg(F.sum("sales_amount").alias("revenue"))


def running_monthly_revenue(g: Gold) -> DataFrame:
    """Monthly revenue, its running total within the year and the previous calendar
    month's revenue. The windows run over one row per month."""
    m = _monthly_revenue(g)
    ytd = F.sum("revenue").over(
        Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    )
    prev = m.select(F.add_months("month", 1).alias("_next"), F.col("revenue").alias("prev_month_revenue"))
    return (
        m.withColumn("ytd_revenue", ytd)
        .join(prev, F.col("month") == F.col("_next"), "left")
        .select("month", "revenue", "ytd_revenue", "prev_month_revenue")
    )


RUNNING_MONTHLY_REVENUE_SQL = warehouse_sql("""
, m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales_amount) AS revenue
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT a.month, a.revenue,
  sum(a.revenue) OVER (PARTITION BY year(a.month) ORDER BY a.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS ytd_revenue,
  b.revenue AS prev_month_revenue
FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)""")


def category_growth_yoy(g: Gold) -> DataFrame:
    """Revenue per category and year with the previous year's revenue and the growth."""
    f = _with_product(g, ["category"]).where(F.col("order_date").isNotNull())
    per_year = f.groupBy("category", F.year("order_date").alias("year")).agg(F.sum("sales_amount").alias("revenue"))
    prev = per_year.select(
        F.col("category").alias("_cat"), (F.col("year") + 1).alias("_year"), F.col("revenue").alias("prev_revenue")
    )
    joined = per_year.join(
        prev, per_year["category"].eqNullSafe(prev["_cat"]) & (per_year["year"] == prev["_year"]), "left"
    )
    growth = F.when(F.col("prev_revenue") != F.lit(0), F.col("revenue") / F.col("prev_revenue") - F.lit(1.0))
    return joined.select("category", "year", "revenue", "prev_revenue", growth.alias("growth"))


CATEGORY_GROWTH_YOY_SQL = warehouse_sql("""
, y AS (SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS year, sum(f.sales_amount) AS revenue
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.year, a.revenue, b.revenue AS prev_revenue,
  CASE WHEN b.revenue <> 0 THEN a.revenue::DOUBLE / b.revenue - 1 END AS growth
FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND b.year = a.year - 1""")


def fulfilment_times(g: Gold) -> DataFrame:
    """Per order month: shipped lines, mean and largest days to ship, late deliveries
    and shipments dated before their order."""
    f = g.fact_sales.where(F.col("order_date").isNotNull())
    days = F.datediff("shipping_date", "order_date")
    return f.groupBy(_month("order_date").alias("month")).agg(
        F.count("shipping_date").alias("shipped_lines"),
        F.avg(days).alias("avg_days_to_ship"),
        F.max(days).alias("max_days_to_ship"),
        F.count(F.when(F.col("shipping_date") > F.col("due_date"), F.lit(1))).alias("late_lines"),
        F.count(F.when(F.col("shipping_date") < F.col("order_date"), F.lit(1))).alias("early_ship_errors"),
    )


FULFILMENT_TIMES_SQL = warehouse_sql("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(shipping_date) AS shipped_lines,
  avg(shipping_date - order_date) AS avg_days_to_ship, CAST(max(shipping_date - order_date) AS INTEGER) AS max_days_to_ship,
  count(*) FILTER (WHERE shipping_date > due_date) AS late_lines,
  count(*) FILTER (WHERE shipping_date < order_date) AS early_ship_errors
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1""")


def _parts(g: Gold, *keys: str) -> DataFrame:
    """The order lines in parts of about ``_PART_LINES`` by ``keys``, so that a task which
    groups them by those keys needs no more memory when there are more lines."""
    if g.fact_rows is None:
        return g.fact_sales
    return g.fact_sales.repartition(min(_MOST_PARTS, g.fact_rows // _PART_LINES + 1), *keys)


def order_summary(g: Gold) -> DataFrame:
    """One row per order number: date, customer, lines, distinct products, quantity, amount."""
    # Two distinct counts in one aggregation would hold every line three times in memory.
    products = _parts(g, "order_number", "product_key").groupBy("order_number", "product_key").agg(
        F.min("order_date").alias("order_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("sales_amount").alias("amount"),
    )
    customers = _parts(g, "order_number", "customer_key").select("order_number", "customer_key").distinct()
    return products.unionByName(customers, allowMissingColumns=True).groupBy("order_number").agg(
        F.min("order_date").alias("order_date"),
        F.min("customer_key").alias("customer_key"),
        F.count("customer_key").alias("customers"),
        F.sum("lines").alias("lines"),
        F.count("product_key").alias("distinct_products"),
        F.sum("quantity").alias("quantity"),
        F.sum("amount").alias("amount"),
    )


ORDER_SUMMARY_SQL = warehouse_sql("""
SELECT order_number, min(order_date) AS order_date, min(customer_key) AS customer_key,
  count(DISTINCT customer_key) AS customers, count(*) AS lines, count(DISTINCT product_key) AS distinct_products,
  sum(quantity) AS quantity, sum(sales_amount) AS amount
FROM fact_sales GROUP BY order_number""")


def sales_cube(g: Gold) -> DataFrame:
    """Lines and revenue rolled up over country, category and year, with a flag per
    column telling a subtotal apart from a NULL value."""
    f = _with_customer(g, ["country"])
    p = g.dim_products.select(F.col("product_key").alias("_pk"), "category")
    f = f.join(p, F.col("product_key") == F.col("_pk"), "left").withColumn("year", F.year("order_date"))
    return f.rollup("country", "category", "year").agg(
        (F.grouping("country") == 1).alias("country_all"),
        (F.grouping("category") == 1).alias("category_all"),
        (F.grouping("year") == 1).alias("year_all"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").alias("revenue"),
    )


SALES_CUBE_SQL = warehouse_sql("""
SELECT c.country, p.category, CAST(year(f.order_date) AS INTEGER) AS year,
  grouping(c.country) = 1 AS country_all, grouping(p.category) = 1 AS category_all,
  grouping(year(f.order_date)) = 1 AS year_all, count(*) AS lines, sum(f.sales_amount) AS revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY ROLLUP (c.country, p.category, year(f.order_date))""")


def shipping_by_country(g: Gold) -> DataFrame:
    """Per customer country and order year: lines, shipped, on time, on-time rate and
    mean days to ship."""
    f = _with_customer(g, ["country"]).where(F.col("order_date").isNotNull())
    agg = f.groupBy("country", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("shipping_date").alias("shipped"),
        F.count(F.when(F.col("shipping_date") <= F.col("due_date"), F.lit(1))).alias("on_time"),
        F.avg(F.datediff("shipping_date", "order_date")).alias("avg_days_to_ship"),
    )
    return agg.select(
        "country", "year", "lines", "shipped", "on_time",
        _ratio(F.col("on_time"), F.col("shipped")).alias("on_time_rate"), "avg_days_to_ship",
    )


SHIPPING_BY_COUNTRY_SQL = warehouse_sql("""
SELECT country, year, lines, shipped, on_time, CASE WHEN shipped <> 0 THEN on_time::DOUBLE / shipped END AS on_time_rate,
  avg_days_to_ship
FROM (SELECT c.country, CAST(year(f.order_date) AS INTEGER) AS year, count(*) AS lines,
    count(f.shipping_date) AS shipped, count(*) FILTER (WHERE f.shipping_date <= f.due_date) AS on_time,
    avg(f.shipping_date - f.order_date) AS avg_days_to_ship
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2) t""")


def sales_by_gender_marital(g: Gold) -> DataFrame:
    """Customers, orders, revenue and revenue per customer by gender and marital status."""
    group = ["gender", "marital_status"]
    # Two distinct counts in one aggregation would hold every line three times in memory.
    lines = _parts(replace(g, fact_sales=_with_customer(g, group)), "order_number")
    orders = lines.groupBy(*group, "order_number").agg(F.sum("sales_amount").alias("revenue"))
    buyers = _with_customer(replace(g, fact_sales=g.fact_sales.select("customer_key").distinct()), group)
    agg = orders.unionByName(buyers, allowMissingColumns=True).groupBy(*group).agg(
        F.count("customer_key").alias("customers"),
        F.count("order_number").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    return agg.withColumn("revenue_per_customer", _ratio(F.col("revenue"), F.col("customers")))


SALES_BY_GENDER_MARITAL_SQL = warehouse_sql("""
SELECT gender, marital_status, customers, orders, revenue,
  CASE WHEN customers <> 0 THEN revenue::DOUBLE / customers END AS revenue_per_customer
FROM (SELECT c.gender, c.marital_status, count(DISTINCT f.customer_key) AS customers,
    count(DISTINCT f.order_number) AS orders, sum(f.sales_amount) AS revenue
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2) t""")


def sales_by_age_band(g: Gold) -> DataFrame:
    """Lines, customers and revenue by the customer's age band at order time and gender."""
    f = _with_customer(g, ["birth_date", "gender"])
    band = age_band(age_in_years("birth_date", "order_date"))
    return f.groupBy(band.alias("age_band"), "gender").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("customer_key").alias("customers"),
        F.sum("sales_amount").alias("revenue"),
    )


AGE_SQL = """CASE WHEN {b} IS NULL OR {d} IS NULL THEN NULL
  ELSE year({d}) - year({b}) - CASE WHEN month({d}) < month({b}) OR (month({d}) = month({b}) AND day({d}) < day({b}))
    THEN 1 ELSE 0 END END"""
AGE_BAND_SQL = """CASE WHEN ({age}) IS NULL THEN 'unknown' WHEN ({age}) < 25 THEN '<25' WHEN ({age}) < 35 THEN '25-34'
  WHEN ({age}) < 45 THEN '35-44' WHEN ({age}) < 55 THEN '45-54' WHEN ({age}) < 65 THEN '55-64' ELSE '65+' END"""

SALES_BY_AGE_BAND_SQL = warehouse_sql(f"""
SELECT {AGE_BAND_SQL.format(age=AGE_SQL.format(b='c.birth_date', d='f.order_date'))} AS age_band, c.gender,
  count(*) AS lines, count(DISTINCT f.customer_key) AS customers, sum(f.sales_amount) AS revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2""")

# Category columns of the country pivot: (output column, category name matched after
# trimming, case-insensitively).
PIVOT_CATEGORIES = [
    ("cycles_revenue", "Cycles"),
    ("parts_revenue", "Parts"),
    ("gear_revenue", "Gear"),
    ("wear_revenue", "Wear"),
    ("service_revenue", "Service"),
]


def country_category_pivot(g: Gold) -> DataFrame:
    """One row per customer country, one revenue column per main category, the rest in
    ``other_revenue`` and everything in ``total_revenue``. Conditional sums keep it one
    aggregation instead of a pivot's extra pass to discover the categories."""
    f = _with_customer(g, ["country"])
    p = g.dim_products.select(F.col("product_key").alias("_pk"), "category")
    f = f.join(p, F.col("product_key") == F.col("_pk"), "left")
    cat = F.upper(F.trim(F.col("category")))
    names = [name.upper() for _, name in PIVOT_CATEGORIES]
    cells = [
        F.coalesce(F.sum(F.when(cat == F.lit(name.upper()), F.col("sales_amount"))), F.lit(0)).cast("bigint").alias(col)
        for col, name in PIVOT_CATEGORIES
    ]
    other = F.when(cat.isNull() | ~cat.isin(names), F.col("sales_amount"))
    return f.groupBy("country").agg(
        *cells,
        F.coalesce(F.sum(other), F.lit(0)).cast("bigint").alias("other_revenue"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("total_revenue"),
    )


COUNTRY_CATEGORY_PIVOT_SQL = warehouse_sql("""
SELECT c.country,
  coalesce(sum(f.sales_amount) FILTER (WHERE upper(trim(p.category, ' ')) = 'CYCLES'), 0) AS cycles_revenue,
  coalesce(sum(f.sales_amount) FILTER (WHERE upper(trim(p.category, ' ')) = 'PARTS'), 0) AS parts_revenue,
  coalesce(sum(f.sales_amount) FILTER (WHERE upper(trim(p.category, ' ')) = 'GEAR'), 0) AS gear_revenue,
  coalesce(sum(f.sales_amount) FILTER (WHERE upper(trim(p.category, ' ')) = 'WEAR'), 0) AS wear_revenue,
  coalesce(sum(f.sales_amount) FILTER (WHERE upper(trim(p.category, ' ')) = 'SERVICE'), 0) AS service_revenue,
  coalesce(sum(f.sales_amount) FILTER (WHERE p.category IS NULL OR upper(trim(p.category, ' '))
    NOT IN ('CYCLES', 'PARTS', 'GEAR', 'WEAR', 'SERVICE')), 0) AS other_revenue,
  coalesce(sum(f.sales_amount), 0) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1""")


def top_products_by_category(g: Gold, n: int = 10) -> DataFrame:
    """Products ranked by revenue within their category; ranks up to ``n`` (ties kept).

    ``rank() <= n`` lets Spark cut each category to its best rows before the shuffle."""
    per_product = (
        g.fact_sales.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.sum("sales_amount").alias("revenue"))
    )
    p = g.dim_products.select(F.col("product_key").alias("_pk"), "category", "product_number", "product_name")
    joined = per_product.join(p, F.col("product_key") == F.col("_pk")).drop("_pk")
    ranked = joined.withColumn(
        "rank", F.rank().over(Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last()))
    )
    return ranked.where(F.col("rank") <= n).select(
        "category", "product_key", "product_number", "product_name", "revenue", "rank"
    )


TOP_PRODUCTS_BY_CATEGORY_SQL = warehouse_sql("""
SELECT * FROM (
  SELECT p.category, r.product_key, p.product_number, p.product_name, r.revenue,
    CAST(rank() OVER (PARTITION BY p.category ORDER BY r.revenue DESC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT product_key, sum(sales_amount) AS revenue FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1) r
  JOIN dim_products p ON r.product_key = p.product_key) t
WHERE rank <= 10""")


def product_pair_affinity(g: Gold, min_orders: int = 20) -> DataFrame:
    """Product pairs found together in at least ``min_orders`` baskets (an order's set of
    products), with support and lift.

    Products in fewer baskets than that drop out first; the distinct (order, product)
    rows that are left meet by order number."""
    lines = g.fact_sales.where(F.col("product_key").isNotNull() & F.col("order_number").isNotNull())
    items = lines.select("order_number", "product_key").distinct().checkpoint()
    total = F.lit(float(items.select("order_number").distinct().count()))
    orders = items.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    items = items.join(orders, "product_key", "left_semi")
    a = items.withColumnRenamed("product_key", "product_a")
    b = items.withColumnRenamed("product_key", "product_b")
    pairs = a.join(b.hint("shuffle_hash"), "order_number").where("product_a < product_b").groupBy("product_a", "product_b")
    pairs = pairs.agg(F.count(F.lit(1)).alias("pair_orders")).where(F.col("pair_orders") >= min_orders)
    for side in ("a", "b"):
        pairs = pairs.join(orders.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        (F.col("pair_orders") / total).alias("support"),
        (F.col("pair_orders") * total / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
    )


PRODUCT_PAIR_AFFINITY_SQL = warehouse_sql("""
, b AS (SELECT DISTINCT order_number, product_key FROM fact_sales
  WHERE product_key IS NOT NULL AND order_number IS NOT NULL),
n AS (SELECT count(DISTINCT order_number) AS n FROM b),
s AS (SELECT product_key, count(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.product_key AS product_a, y.product_key AS product_b, count(*) AS pair_orders
  FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_key < y.product_key GROUP BY 1, 2
  HAVING count(*) >= 20)
SELECT p.product_a, p.product_b, p.pair_orders, sa.orders AS orders_a, sb.orders AS orders_b,
  p.pair_orders::DOUBLE / n.n AS support, p.pair_orders::DOUBLE * n.n / (sa.orders * sb.orders) AS lift
FROM p JOIN s sa ON p.product_a = sa.product_key JOIN s sb ON p.product_b = sb.product_key, n""")


def _job(report):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return report(gold_from_bronze(spark, folder))

    run.__name__ = f"{report.__name__}_job"
    run.__doc__ = report.__doc__
    return run


monthly_sales_job = _job(monthly_sales)
daily_sales_job = _job(daily_sales)
sales_by_country_year_job = _job(sales_by_country_year)
sales_by_category_job = _job(sales_by_category)
product_line_share_job = _job(product_line_share)
running_monthly_revenue_job = _job(running_monthly_revenue)
category_growth_yoy_job = _job(category_growth_yoy)
fulfilment_times_job = _job(fulfilment_times)
order_summary_job = _job(order_summary)
sales_cube_job = _job(sales_cube)
shipping_by_country_job = _job(shipping_by_country)
sales_by_gender_marital_job = _job(sales_by_gender_marital)
sales_by_age_band_job = _job(sales_by_age_band)
country_category_pivot_job = _job(country_category_pivot)
top_products_by_category_job = _job(top_products_by_category)
product_pair_affinity_job = _job(product_pair_affinity)
