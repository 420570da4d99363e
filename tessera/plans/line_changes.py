"""Keep order lines and their fact rows current from a log of arriving lines.

A line arrives once or many times: late, corrected, or just repeated. Each run stores the
arrivals it has not seen, works out the lines they touch from their whole history, and
adds a new version of the lines that changed. Older versions are passed over on read, so
a run writes as much as has changed, whatever the size of the tables; after some runs
the tables are written anew without them.

Arrivals, cleaned lines and fact rows are published in one commit. A run that fails
changes nothing, and arrivals may come in any order.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.conform import limit_text, stamp_load_time
from tessera.plans.gold import dim_customers, dim_products, fact_sales, warehouse_sql
from tessera.plans.silver import LOAD_INSTANT, SILVER_SQL, clean_sales_columns, read_silver
from tessera.sources.bronze import FEED_COLUMNS, folder_state, read_table
from tessera.storage.layers import Warehouse
from tessera.storage.workspace import job_folder

LAYER, ARRIVALS, LINES, FACTS = "order_lines", "arrivals", "lines", "facts"
#: The tables are written anew once the cleaned lines lie in more folders than this.
MOST_FOLDERS = 24

LINE = ["sls_order_nm", "sls_line_no"]
CONTENT = FEED_COLUMNS["crm_sales_details"][1:]
HISTORY = ("first_arrival", "last_change", "revisions")
ARRIVALS_DDL = (
    "arrival_id BIGINT, sls_order_nm STRING, sls_line_no BIGINT, " + ", ".join(f"{c} STRING" for c in CONTENT)
    + ", arrived_at TIMESTAMP"
)
LINES_DDL = (
    "sls_order_nm STRING, sls_line_no BIGINT, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, sls_ship_dt DATE, "
    "sls_due_dt DATE, sls_sales BIGINT, sls_quantity INT, sls_price BIGINT, first_arrival TIMESTAMP, last_change TIMESTAMP, "
    "revisions BIGINT, dwh_create_date TIMESTAMP_NTZ, version BIGINT, replaces BOOLEAN"
)
FACT_COLUMNS = (
    "order_number", "line_no", "product_key", "customer_key", "order_date", "shipping_date", "due_date", "sales_amount",
    "quantity", "price", *HISTORY,
)


def line_states(arrivals: DataFrame, as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    """The latest arrival of every line, cleaned, with when it first arrived, how often an
    arrival differed from the one before, and when that last happened.

    All of it comes from windows over the same line and order, so rows are shuffled and
    sorted once."""
    line = Window.partitionBy(*LINE)
    in_order = line.orderBy("arrived_at", "arrival_id")
    content = F.struct(*CONTENT)
    before = F.lag(content).over(in_order)
    marked = arrivals.withColumns({
        "_changed": before.isNotNull() & ~content.eqNullSafe(before),
        "_last": F.lead("arrival_id").over(in_order).isNull(),
    })
    changed_at = F.when(F.col("_changed"), F.col("arrived_at"))
    told = marked.withColumns({
        "first_arrival": F.min("arrived_at").over(line),
        "last_change": F.coalesce(F.max(changed_at).over(line), F.min("arrived_at").over(line)),
        "revisions": F.count_if("_changed").over(line),
    })
    latest = told.where("_last").select(*LINE, *CONTENT, *HISTORY)
    return limit_text(stamp_load_time(clean_sales_columns(latest), as_of))


def current_rows(rows: DataFrame, lines: DataFrame, names: tuple[str, str] = tuple(LINE)) -> DataFrame:
    """``rows`` without those of older versions of their line. ``lines`` are all versions;
    only lines that were ever replaced take part in the join. ``names`` are the columns of
    ``rows`` that name a line."""
    latest = lines.where("replaces").groupBy(*(F.col(c).alias(f"_{c}") for c in LINE)).agg(F.max("version").alias("_latest"))
    same = (F.col(names[0]) == F.col(f"_{LINE[0]}")) & (F.col(names[1]) == F.col(f"_{LINE[1]}"))
    return rows.join(latest, same, "left").where("_latest is null or version = _latest").select(*rows.columns)


class OrderLines:
    """The lasting tables of order lines: their arrivals, current states and fact rows."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def lines(self) -> DataFrame:
        """The current state of every line."""
        versions = self.warehouse.read(LAYER, LINES, schema=LINES_DDL)
        return current_rows(versions, versions)

    def facts(self) -> DataFrame:
        """The fact rows of every line's current state."""
        versions = self.warehouse.read(LAYER, LINES, schema=LINES_DDL)
        return current_rows(self.warehouse.read(LAYER, FACTS), versions, FACT_COLUMNS[:2]).select(*FACT_COLUMNS)

    def _touched_states(self, new: DataFrame, as_of: dt.datetime) -> DataFrame:
        """States of the lines that ``new`` arrivals touch, where they differ from those held."""
        held, touched = self.warehouse.read(LAYER, ARRIVALS, schema=ARRIVALS_DDL), new.select(*LINE).distinct()
        states = line_states(held.join(touched, LINE, "left_semi").unionByName(new), as_of)
        told = [c for c in states.columns if c not in (*LINE, "dwh_create_date")]
        before = self.lines().join(touched, LINE, "left_semi").select(*LINE, F.struct(*told).alias("_before"))
        compared = states.join(before, LINE, "left").where(~F.struct(*told).eqNullSafe(F.col("_before")))
        return compared.withColumn("replaces", F.col("_before").isNotNull()).drop("_before")

    def load(
        self, arrivals: DataFrame, silver: dict[str, DataFrame], state: str = "", as_of: dt.datetime = LOAD_INSTANT
    ) -> DataFrame:
        """Take in new arrivals and return the current fact rows.

        ``arrivals`` may be the whole log or a part of it. ``silver`` holds the tables that
        both dimensions are built from; ``state`` identifies their content, and when it
        changes, so may the dimensions' keys, and all lines are linked again."""
        warehouse = self.warehouse
        held, run, label = warehouse.tables(LAYER), warehouse.new_run(f"of-{state}"), f"of-{state}"
        linked = bool(held) and warehouse.current_run(LAYER)[0].endswith(label)
        seen = warehouse.read(LAYER, ARRIVALS, schema=ARRIVALS_DDL).select("arrival_id")
        new = arrivals.select("arrival_id", *LINE, *CONTENT, "arrived_at").join(seen, "arrival_id", "left_anti")
        added = {ARRIVALS: warehouse.write_table(LAYER, run, ARRIVALS, new)}
        if linked and not added[ARRIVALS]:
            return self.facts()

        changed = self._touched_states(warehouse.read_written(LAYER, run, ARRIVALS), as_of)
        changed = changed.withColumn("version", F.lit(time.time_ns()))
        added[LINES] = warehouse.write_table(LAYER, run, LINES, changed)
        changed = warehouse.spark.read.schema(LINES_DDL).parquet(warehouse.table_path(LAYER, run, LINES))
        if not linked:
            versions = warehouse.read(LAYER, LINES, schema=LINES_DDL).unionByName(changed)
            changed = current_rows(versions, versions)
            held.pop(FACTS, None)
        added[FACTS] = warehouse.write_table(LAYER, run, FACTS, self._link(changed, silver))
        for name, rows in added.items():
            paths, before = held.get(name, ([], 0))
            held[name] = ([*paths, warehouse.table_path(LAYER, run, name)], before + rows)
        warehouse.commit(LAYER, run, label, {}, carried=held)
        if len(held[LINES][0]) > MOST_FOLDERS:
            self.compact(label)
        return self.facts()

    @staticmethod
    def _link(lines: DataFrame, silver: dict[str, DataFrame]) -> DataFrame:
        carried = ("sls_line_no", *HISTORY, "version")
        facts = fact_sales(lines, dim_customers(silver), dim_products(silver), carry=carried)
        return facts.withColumnRenamed("sls_line_no", "line_no").select(*FACT_COLUMNS, "version")

    def compact(self, label: str) -> None:
        """Write the tables anew, without replaced versions and in few folders."""
        facts = current_rows(
            self.warehouse.read(LAYER, FACTS), self.warehouse.read(LAYER, LINES, schema=LINES_DDL), FACT_COLUMNS[:2]
        )
        lines = self.lines().withColumn("replaces", F.lit(False))
        arrivals = self.warehouse.read(LAYER, ARRIVALS, schema=ARRIVALS_DDL)
        self.warehouse.replace_tables(LAYER, label, {ARRIVALS: arrivals, LINES: lines, FACTS: facts})


def sales_change_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of all order lines in the arrival log, kept current in lasting tables:
    corrected lines replace their older state, repeated ones change nothing."""
    stored = OrderLines(Warehouse(spark, job_folder(spark, "order_lines")))
    arrivals = read_table(spark, folder, "crm_sales_arrivals")
    return stored.load(arrivals, read_silver(spark, folder), folder_state(spark, folder))


# Reference SQL (DuckDB dialect). The cleaning rules are those of the sales table, applied
# to the latest arrivals, whose order and line number share one column for that.
_CLEANED_SQL = SILVER_SQL["silver_sales"].replace("crm_sales_details", "latest")
SALES_CHANGE_LOAD_SQL = warehouse_sql(f"""
, steps AS (SELECT *, row_number() OVER w AS n, lead(arrival_id) OVER w IS NULL AS is_last,
    lag(arrival_id) OVER w IS NOT NULL AND ({" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in CONTENT)}) AS changed
  FROM crm_sales_arrivals WINDOW w AS (PARTITION BY sls_order_nm, sls_line_no ORDER BY arrived_at, arrival_id)),
told AS (SELECT sls_order_nm, sls_line_no, min(arrived_at) AS first_arrival, count(*) FILTER (changed) AS revisions,
    coalesce(max(arrived_at) FILTER (changed), min(arrived_at)) AS last_change FROM steps GROUP BY 1, 2),
latest AS (SELECT * REPLACE (sls_order_nm || '|' || sls_line_no AS sls_order_nm) FROM steps WHERE is_last),
cleaned AS ({_CLEANED_SQL})
SELECT t.sls_order_nm AS order_number, t.sls_line_no AS line_no, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
  s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity,
  s.sls_price AS price, t.first_arrival, t.last_change, t.revisions
FROM told t JOIN cleaned s ON s.sls_order_nm = t.sls_order_nm || '|' || t.sls_line_no
LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id""")
