"""Data-quality audits of the bronze extracts and the published warehouse.

Profiles and duplicate checks unpivot or group whole rows so Spark aggregates them
map-side; audits of cleaning rules reuse the exact expressions the silver jobs apply,
so an audit can never disagree with what was loaded.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import codes
from tessera.functions.dates import compact_date_is_valid, parse_compact_date, parse_iso_date
from tessera.functions.measures import strict_int
from tessera.functions.text import decode_codes, decode_country
from tessera.plans.gold import dim_customers, dim_products, fact_sales, warehouse_sql
from tessera.functions.measures import repair_amount
from tessera.plans.silver import LOAD_INSTANT, read_silver, silver_customers
from tessera.sources.bronze import BRONZE_TABLES, FEED_COLUMNS, read_bronze, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _as_text(c: str):
    return F.col(c).cast("string")


def column_profile(bronze: dict[str, DataFrame]) -> DataFrame:
    """Per bronze column: rows, NULLs, blanks, exact distinct values and text length
    range. Each table is unpivoted to (column, value) and grouped, so repeated values
    collapse map-side before the shuffle."""
    frames = []
    for table in BRONZE_TABLES:
        df = bronze[table]
        cells = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(c).alias("value")) for c in df.columns])
        )
        per_value = df.select(cells.alias("kv")).select("kv.*").groupBy("column_name", "value").count()
        v = F.col("value")
        frames.append(
            per_value.groupBy("column_name").agg(
                F.sum("count").alias("rows"),
                F.coalesce(F.sum(F.when(v.isNull(), F.col("count"))), F.lit(0)).alias("nulls"),
                F.coalesce(F.sum(F.when(F.trim(v) == F.lit(""), F.col("count"))), F.lit(0)).alias("blanks"),
                F.count(v).alias("distinct_values"),
                F.min(F.length(v)).alias("min_length"),
                F.max(F.length(v)).alias("max_length"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    return _union(frames).select(
        "table_name", "column_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"),
        F.col("blanks").cast("bigint"), "distinct_values", "min_length", "max_length",
    )


def _profile_sql() -> str:
    parts = []
    for table in BRONZE_TABLES:
        for c in FEED_COLUMNS[table]:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) - count({c}) AS nulls, count(*) FILTER (WHERE trim(CAST({c} AS VARCHAR), ' ') = '') AS blanks, "
                f"count(DISTINCT CAST({c} AS VARCHAR)) AS distinct_values, "
                f"CAST(min(length(CAST({c} AS VARCHAR))) AS INTEGER) AS min_length, "
                f"CAST(max(length(CAST({c} AS VARCHAR))) AS INTEGER) AS max_length FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()


def exact_duplicate_rows(bronze: dict[str, DataFrame]) -> DataFrame:
    """Every full row that occurs more than once in a bronze table, rendered as text
    ('|'-separated, NULL as \\N), with its number of copies.

    Few rows are repeated. Counting the rows' hashes tells which can be, and only those are
    held in memory and compared in full."""
    frames = []
    for table in BRONZE_TABLES:
        df = bronze[table]
        marks = df.groupBy(F.xxhash64(*df.columns).alias("_mark")).count().where("count > 1").select("_mark")
        df = df.join(marks.hint("shuffle_hash"), F.xxhash64(*df.columns) == F.col("_mark"), "left_semi")
        text = F.concat_ws("|", *[F.coalesce(_as_text(c), F.lit("\\N")) for c in df.columns])
        frames.append(
            df.groupBy(*df.columns).count().where(F.col("count") > 1).select(
                F.lit(table).alias("table_name"), text.alias("row_text"), F.col("count").alias("copies")
            )
        )
    return _union(frames)


def _dup_sql() -> str:
    parts = []
    for table in BRONZE_TABLES:
        cols = FEED_COLUMNS[table]
        text = " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '\\N')" for c in cols)
        parts.append(
            f"SELECT '{table}' AS table_name, {text} AS row_text, count(*) AS copies FROM {table} "
            f"GROUP BY ALL HAVING count(*) > 1"
        )
    return "\nUNION ALL\n".join(
        f"SELECT table_name, row_text, copies FROM ({p})" for p in parts
    )


EXACT_DUPLICATE_ROWS_SQL = _dup_sql()


def duplicate_customer_ids(bronze: DataFrame, as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    """Customer ids with several CRM records: record counts, undated records, the date
    of the record the cleaning keeps and the newest dated record. Records without an id
    are summarised in one extra row."""
    cols = bronze.columns
    date = parse_iso_date("cst_create_date")
    per_id = bronze.groupBy("cst_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct(F.struct(*cols)).alias("distinct_records"),
        F.count(F.when(F.col("cst_create_date").isNull(), F.lit(1))).alias("undated_records"),
        F.max(date).alias("_newest"),
    ).where((F.col("records") >= 2) | F.col("cst_id").isNull())
    kept = silver_customers(bronze, as_of).select(F.col("cst_id").alias("_id"), F.col("cst_create_date").alias("_kept"))
    joined = per_id.join(kept, F.col("cst_id") == F.col("_id"), "left")
    return joined.select(
        "cst_id", "records", "distinct_records", "undated_records",
        F.col("_kept").alias("kept_create_date"),
        F.when(F.col("cst_id").isNotNull(), F.col("_newest")).alias("newest_dated"),
    )


DUPLICATE_CUSTOMER_IDS_SQL = warehouse_sql("""
, per AS (SELECT cst_id, count(*) AS records,
  count(DISTINCT (cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date))
    AS distinct_records,
  count(*) FILTER (WHERE cst_create_date IS NULL) AS undated_records,
  max(CAST(strptime(trim(cst_create_date, ' '), '%Y-%m-%d') AS DATE)) AS newest
  FROM crm_cust_info GROUP BY 1 HAVING count(*) >= 2 OR cst_id IS NULL)
SELECT p.cst_id, p.records, p.distinct_records, p.undated_records, s.cst_create_date AS kept_create_date,
  CASE WHEN p.cst_id IS NOT NULL THEN p.newest END AS newest_dated
FROM per p LEFT JOIN silver_customers s ON p.cst_id = s.cst_id""")

# Coded columns audited: (bronze table, column, how the cleaning maps it).
CODED_COLUMNS = [
    ("crm_cust_info", "cst_marital_status", lambda c: decode_codes(c, codes.MARITAL_STATUS)),
    ("crm_cust_info", "cst_gndr", lambda c: decode_codes(c, codes.CRM_GENDER)),
    ("crm_prd_info", "prd_line", lambda c: decode_codes(c, codes.PRODUCT_LINE)),
    ("erp_cust_az12", "gen", lambda c: decode_codes(c, codes.ERP_GENDER)),
    ("erp_loc_a101", "cntry", lambda c: decode_country(c, codes.COUNTRY)),
]


def code_value_audit(bronze: dict[str, DataFrame]) -> DataFrame:
    """Every raw value of each coded column with its frequency, the value the cleaning
    maps it to and whether a non-blank value fell through to 'n/a'."""
    frames = []
    for table, column, mapper in CODED_COLUMNS:
        counted = bronze[table].groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        mapped = mapper(F.col("raw_value"))
        raw = F.col("raw_value")
        frames.append(
            counted.select(
                F.lit(column).alias("column_name"), "raw_value", "rows", mapped.alias("mapped_value"),
                ((mapped == F.lit(codes.UNKNOWN)) & raw.isNotNull() & (F.trim(raw) != F.lit(""))).alias("unmapped"),
            )
        )
    return _union(frames)


CODE_VALUE_AUDIT_SQL = """
WITH v AS (
  SELECT 'cst_marital_status' AS column_name, cst_marital_status AS raw_value, count(*) AS rows,
    CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS mapped_value
  FROM crm_cust_info GROUP BY 2
  UNION ALL
  SELECT 'cst_gndr', cst_gndr, count(*),
    CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END
  FROM crm_cust_info GROUP BY 2
  UNION ALL
  SELECT 'prd_line', prd_line, count(*),
    CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other sales'
      WHEN 'T' THEN 'Touring' ELSE 'n/a' END
  FROM crm_prd_info GROUP BY 2
  UNION ALL
  SELECT 'gen', gen, count(*),
    CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female' WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
      ELSE 'n/a' END
  FROM erp_cust_az12 GROUP BY 2
  UNION ALL
  SELECT 'cntry', cntry, count(*),
    CASE WHEN trim(cntry, ' ') = 'DE' THEN 'GERMANY' WHEN trim(cntry, ' ') IN ('US', 'USA') THEN 'United States'
      WHEN coalesce(trim(cntry, ' '), '') = '' THEN 'n/a' ELSE trim(cntry, ' ') END
  FROM erp_loc_a101 GROUP BY 2)
SELECT column_name, raw_value, rows, mapped_value,
  mapped_value = 'n/a' AND raw_value IS NOT NULL AND trim(raw_value, ' ') <> '' AS unmapped FROM v"""

DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def sales_date_quality(bronze: DataFrame) -> DataFrame:
    """Order lines per date column and problem: NULL, zero, wrong length, shipped
    before ordered, due before shipped. One aggregation pass, then unpivoted."""
    checks = []
    for c in DATE_COLUMNS:
        text = F.col(c)
        checks += [
            (c, "null", text.isNull()),
            (c, "zero", F.trim(text).try_cast("bigint") == F.lit(0)),
            (c, "length", F.length(text) != F.lit(8)),
        ]
    parsed = {c: F.when(compact_date_is_valid(c), parse_compact_date(c, lenient=True)) for c in DATE_COLUMNS}
    checks.append(("sls_ship_dt", "ship_before_order", parsed["sls_ship_dt"] < parsed["sls_order_dt"]))
    checks.append(("sls_due_dt", "due_before_ship", parsed["sls_due_dt"] < parsed["sls_ship_dt"]))
    counts = bronze.agg(
        *[F.count(F.when(cond, F.lit(1))).alias(f"{c}:{reason}") for c, reason, cond in checks]
    )
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(reason).alias("reason"), F.col(f"`{c}:{reason}`").alias("rows"))
                for c, reason, _ in checks
            ]
        )
    )
    return counts.select(cells.alias("x")).select("x.*").where(F.col("rows") > 0)


def _date_quality_sql() -> str:
    parts = []
    for c in DATE_COLUMNS:
        parts += [
            f"SELECT '{c}' AS column_name, 'null' AS reason, count(*) FILTER (WHERE {c} IS NULL) AS rows FROM crm_sales_details",
            f"SELECT '{c}', 'zero', count(*) FILTER (WHERE TRY_CAST(trim({c}, ' ') AS BIGINT) = 0) FROM crm_sales_details",
            f"SELECT '{c}', 'length', count(*) FILTER (WHERE length({c}) <> 8) FROM crm_sales_details",
        ]

    def valid(c):
        return f"({c} IS NOT NULL AND TRY_CAST(trim({c}, ' ') AS BIGINT) <> 0 AND length({c}) = 8)"

    def d(c):
        return f"CAST(try_strptime({c}, '%Y%m%d') AS DATE)"

    parts.append(
        "SELECT 'sls_ship_dt', 'ship_before_order', count(*) FILTER (WHERE "
        f"{valid('sls_ship_dt')} AND {valid('sls_order_dt')} AND {d('sls_ship_dt')} < {d('sls_order_dt')}) FROM crm_sales_details"
    )
    parts.append(
        "SELECT 'sls_due_dt', 'due_before_ship', count(*) FILTER (WHERE "
        f"{valid('sls_due_dt')} AND {valid('sls_ship_dt')} AND {d('sls_due_dt')} < {d('sls_ship_dt')}) FROM crm_sales_details"
    )
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") t WHERE rows > 0"


SALES_DATE_QUALITY_SQL = _date_quality_sql()


def measure_repair_audit(bronze: DataFrame) -> DataFrame:
    """Order lines by which measure repair the cleaning applied, with the raw and the
    repaired amount totals."""
    s = strict_int("sls_sales", "bigint", "sales amount")
    q = strict_int("sls_quantity", "int", "quantity")
    p = strict_int("sls_price", "bigint", "price")
    expected = q.cast("bigint") * F.abs(p)
    amount_repaired = F.coalesce(s.isNull() | (s <= F.lit(0)) | (s != expected), F.lit(False))
    price_derived = p.isNull() | (p <= F.lit(0))
    return bronze.groupBy(amount_repaired.alias("amount_repaired"), price_derived.alias("price_derived")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(s).alias("raw_total"), F.sum(repair_amount(s, q, p)).alias("clean_total")
    )


MEASURE_REPAIR_AUDIT_SQL = """
WITH r AS (SELECT CAST(trim(sls_sales, ' ') AS BIGINT) AS s, CAST(trim(sls_quantity, ' ') AS BIGINT) AS q,
  CAST(trim(sls_price, ' ') AS BIGINT) AS p FROM crm_sales_details)
SELECT coalesce(s IS NULL OR s <= 0 OR s <> q * abs(p), false) AS amount_repaired, p IS NULL OR p <= 0 AS price_derived,
  count(*) AS lines, sum(s) AS raw_total,
  sum(CASE WHEN s IS NULL OR s <= 0 OR s <> q * abs(p) THEN q * abs(p) ELSE s END) AS clean_total
FROM r GROUP BY 1, 2"""


def orphan_sales_report(fact_with_keys: DataFrame) -> DataFrame:
    """Fact lines missing their customer link, product link or both: lines, amount and
    the number of distinct raw keys that failed to match. Needs the fact with natural
    keys kept."""
    no_c = F.col("customer_key").isNull()
    no_p = F.col("product_key").isNull()
    reason = F.when(no_c & no_p, F.lit("neither")).when(no_c, F.lit("no_customer")).when(no_p, F.lit("no_product"))
    key = (
        F.when(reason == F.lit("no_customer"), F.struct(F.col("sls_cust_id").cast("string").alias("a"), F.lit("").alias("b")))
        .when(reason == F.lit("no_product"), F.struct(F.col("sls_prd_key").alias("a"), F.lit("").alias("b")))
        .otherwise(F.struct(F.col("sls_cust_id").cast("string").alias("a"), F.col("sls_prd_key").alias("b")))
    )
    single_null = (reason != F.lit("neither")) & key["a"].isNull()
    counted_key = F.when(~single_null, key)
    return fact_with_keys.where(reason.isNotNull()).groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").alias("amount"),
        F.countDistinct(counted_key).alias("distinct_keys"),
    )


ORPHAN_SALES_REPORT_SQL = warehouse_sql("""
, f AS (SELECT s.sls_cust_id, s.sls_prd_key, s.sls_sales AS sales_amount, p.product_key, c.customer_key
  FROM silver_sales s LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id)
SELECT 'no_customer' AS reason, count(*) AS lines, sum(sales_amount) AS amount, count(DISTINCT sls_cust_id) AS distinct_keys
FROM f WHERE customer_key IS NULL AND product_key IS NOT NULL HAVING count(*) > 0
UNION ALL
SELECT 'no_product', count(*), sum(sales_amount), count(DISTINCT sls_prd_key)
FROM f WHERE product_key IS NULL AND customer_key IS NOT NULL HAVING count(*) > 0
UNION ALL
SELECT 'neither', count(*), sum(sales_amount), count(DISTINCT (CAST(sls_cust_id AS VARCHAR), sls_prd_key))
FROM f WHERE product_key IS NULL AND customer_key IS NULL HAVING count(*) > 0""")


def customer_match_report(silver: dict[str, DataFrame]) -> DataFrame:
    """Per cleaned customer: matching ERP demographic and location rows and whether a
    matched ERP gender contradicts the CRM gender."""
    c = silver["crm_cust_info"].select("cst_id", "cst_key", "cst_gndr")
    demo = silver["erp_cust_az12"].groupBy(F.col("cid").alias("_d")).agg(
        F.count(F.lit(1)).alias("_dm"),
        F.max(F.col("gen") == F.lit("Female")).alias("_f"),
        F.max(F.col("gen") == F.lit("Male")).alias("_m"),
    )
    loc = silver["erp_loc_a101"].groupBy(F.col("cid").alias("_l")).agg(F.count(F.lit(1)).alias("_lm"))
    joined = c.join(demo, F.col("cst_key") == F.col("_d"), "left").join(loc, F.col("cst_key") == F.col("_l"), "left")
    conflict = ((F.col("cst_gndr") == F.lit("Female")) & F.col("_m")) | ((F.col("cst_gndr") == F.lit("Male")) & F.col("_f"))
    return joined.select(
        "cst_id", "cst_key",
        F.coalesce(F.col("_dm"), F.lit(0)).cast("bigint").alias("demo_matches"),
        F.coalesce(F.col("_lm"), F.lit(0)).cast("bigint").alias("loc_matches"),
        F.coalesce(conflict, F.lit(False)).alias("gender_conflict"),
    )


CUSTOMER_MATCH_REPORT_SQL = warehouse_sql("""
SELECT c.cst_id, c.cst_key,
  (SELECT count(*) FROM silver_demographics d WHERE d.cid = c.cst_key) AS demo_matches,
  (SELECT count(*) FROM silver_locations l WHERE l.cid = c.cst_key) AS loc_matches,
  coalesce((SELECT bool_or(d.gen <> 'n/a' AND c.cst_gndr <> 'n/a' AND d.gen <> c.cst_gndr)
    FROM silver_demographics d WHERE d.cid = c.cst_key), false) AS gender_conflict
FROM silver_customers c""")


def dimension_fanout_report(customers: DataFrame, products: DataFrame, fact: DataFrame) -> DataFrame:
    """Natural keys with more than one dimension row (repeated lookups multiplied them)
    and the number of fact lines pointing at those rows."""
    c_lines = fact.groupBy(F.col("customer_key").alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    p_lines = fact.groupBy(F.col("product_key").alias("_k")).agg(F.count(F.lit(1)).alias("_n"))

    def fanout(dim, key, natural, lines, kind):
        per_row = dim.select(key, natural).join(lines, F.col(key) == F.col("_k"), "left")
        agg = per_row.groupBy(natural).agg(
            F.count(F.lit(1)).alias("dimension_rows"), F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("fact_lines")
        )
        return agg.where(F.col("dimension_rows") > 1).select(
            F.lit(kind).alias("kind"), F.col(natural).cast("string").alias("natural_key"), "dimension_rows", "fact_lines"
        )

    return fanout(customers, "customer_key", "customer_id", c_lines, "customer").unionByName(
        fanout(products, "product_key", "product_number", p_lines, "product")
    )


DIMENSION_FANOUT_REPORT_SQL = warehouse_sql("""
, cl AS (SELECT customer_key, count(*) AS n FROM fact_sales GROUP BY 1),
pl AS (SELECT product_key, count(*) AS n FROM fact_sales GROUP BY 1)
SELECT 'customer' AS kind, CAST(d.customer_id AS VARCHAR) AS natural_key, count(*) AS dimension_rows,
  coalesce(sum(cl.n), 0) AS fact_lines
FROM dim_customers d LEFT JOIN cl ON d.customer_key = cl.customer_key GROUP BY d.customer_id HAVING count(*) > 1
UNION ALL
SELECT 'product', d.product_number, count(*), coalesce(sum(pl.n), 0)
FROM dim_products d LEFT JOIN pl ON d.product_key = pl.product_key GROUP BY d.product_number HAVING count(*) > 1""")


def load_reconciliation(bronze: dict[str, DataFrame], silver: dict[str, DataFrame], gold) -> DataFrame:
    """Row-count and key invariants of one load: silver against bronze, dense keys of
    both dimensions and fact rows against cleaned sales. Each side is a one-row
    aggregate; they are stacked and paired by check name."""

    def side(df, check, which, expr):
        return df.agg(expr.cast("bigint").alias("value")).select(
            F.lit(check).alias("check_name"), F.lit(which).alias("side"), "value"
        )

    parts = [
        side(bronze["crm_cust_info"], "silver_customers_rows", "expected", F.countDistinct("cst_id")),
        side(silver["crm_cust_info"], "silver_customers_rows", "actual", F.count(F.lit(1))),
    ]
    for table, check in [
        ("crm_prd_info", "silver_products_rows"), ("crm_sales_details", "silver_sales_rows"),
        ("erp_cust_az12", "silver_demographics_rows"), ("erp_loc_a101", "silver_locations_rows"),
        ("erp_px_cat_g1v2", "silver_categories_rows"),
    ]:
        parts.append(side(bronze[table], check, "expected", F.count(F.lit(1))))
        parts.append(side(silver[table], check, "actual", F.count(F.lit(1))))
    parts += [
        side(gold.dim_customers, "customer_keys_dense", "expected", F.count(F.lit(1))),
        side(gold.dim_customers, "customer_keys_dense", "actual", F.coalesce(F.max("customer_key"), F.lit(0))),
        side(gold.dim_products, "product_keys_dense", "expected", F.count(F.lit(1))),
        side(gold.dim_products, "product_keys_dense", "actual", F.coalesce(F.max("product_key"), F.lit(0))),
        side(silver["crm_sales_details"], "fact_rows", "expected", F.count(F.lit(1))),
        side(gold.fact_sales, "fact_rows", "actual", F.count(F.lit(1))),
    ]
    stacked = _union(parts)
    paired = stacked.groupBy("check_name").agg(
        F.max(F.when(F.col("side") == F.lit("expected"), F.col("value"))).alias("expected"),
        F.max(F.when(F.col("side") == F.lit("actual"), F.col("value"))).alias("actual"),
    )
    return paired.withColumn("passed", F.col("expected") == F.col("actual"))


LOAD_RECONCILIATION_SQL = warehouse_sql("""
, checks AS (
  SELECT 'silver_customers_rows' AS check_name, (SELECT count(DISTINCT cst_id) FROM crm_cust_info) AS expected,
    (SELECT count(*) FROM silver_customers) AS actual
  UNION ALL SELECT 'silver_products_rows', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM silver_products)
  UNION ALL SELECT 'silver_sales_rows', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM silver_sales)
  UNION ALL SELECT 'silver_demographics_rows', (SELECT count(*) FROM erp_cust_az12), (SELECT count(*) FROM silver_demographics)
  UNION ALL SELECT 'silver_locations_rows', (SELECT count(*) FROM erp_loc_a101), (SELECT count(*) FROM silver_locations)
  UNION ALL SELECT 'silver_categories_rows', (SELECT count(*) FROM erp_px_cat_g1v2), (SELECT count(*) FROM silver_categories)
  UNION ALL SELECT 'customer_keys_dense', (SELECT count(*) FROM dim_customers), (SELECT coalesce(max(customer_key), 0) FROM dim_customers)
  UNION ALL SELECT 'product_keys_dense', (SELECT count(*) FROM dim_products), (SELECT coalesce(max(product_key), 0) FROM dim_products)
  UNION ALL SELECT 'fact_rows', (SELECT count(*) FROM silver_sales), (SELECT count(*) FROM fact_sales))
SELECT check_name, expected, actual, expected = actual AS passed FROM checks""")


def column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per bronze column: rows, NULLs, blanks, exact distinct values and text length range."""
    return column_profile(read_bronze(spark, folder))


def exact_duplicate_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every full row that occurs more than once in a bronze table, rendered as text
    ('|'-separated, NULL as \\N), with its number of copies."""
    return exact_duplicate_rows(read_bronze(spark, folder))


def duplicate_customer_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids with several CRM records: record counts, undated records, the date of the
    record the cleaning keeps and the newest dated record."""
    return duplicate_customer_ids(read_table(spark, folder, "crm_cust_info"))


def code_value_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw value of each coded column with its frequency, the value the cleaning maps it
    to and whether a non-blank value fell through to 'n/a'."""
    return code_value_audit(read_bronze(spark, folder))


def sales_date_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines per date column and problem: NULL, zero, wrong length, shipped before
    ordered, due before shipped."""
    return sales_date_quality(read_table(spark, folder, "crm_sales_details"))


def measure_repair_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines by which measure repair the cleaning applied, with the raw and the repaired
    amount totals."""
    return measure_repair_audit(read_table(spark, folder, "crm_sales_details"))


def orphan_sales_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact lines missing their customer link, product link or both: lines, amount and the
    number of distinct raw keys that failed to match."""
    silver = read_silver(spark, folder)
    fact = fact_sales(silver["crm_sales_details"], dim_customers(silver), dim_products(silver), keep_natural_keys=True)
    return orphan_sales_report(fact)


def customer_match_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned customer: matching ERP demographic and location rows and whether a matched
    ERP gender contradicts the CRM gender."""
    return customer_match_report(read_silver(spark, folder))


def dimension_fanout_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys with more than one dimension row (repeated lookups multiplied them) and the
    number of fact lines pointing at those rows."""
    from tessera.plans.gold import build_gold

    g = build_gold(read_silver(spark, folder))
    return dimension_fanout_report(g.dim_customers, g.dim_products, g.fact_sales)


def load_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row-count and key invariants of one load: silver against bronze, dense keys of both
    dimensions and fact rows against cleaned sales."""
    from tessera.plans.gold import build_gold

    silver = read_silver(spark, folder)
    return load_reconciliation(read_bronze(spark, folder), silver, build_gold(silver))
