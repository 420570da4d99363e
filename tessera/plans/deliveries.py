"""Jobs over delivered CSV files: landing them in bronze (whole files or line by line
with a quarantine), delivery reports, text-length checks, and applying delivered
customer and order records to the cleaned tables.

Writes are append-only and exactly once: a job skips the files or lines an earlier run
already landed, and each append is a single atomic job commit (a task retried after a
lost executor never leaves a duplicate), so rerunning a job adds nothing twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions import codes
from tessera.functions.csvline import split_fields, strip_line_end
from tessera.functions.dates import parse_iso_date
from tessera.plans.silver import (
    CUSTOMER_TIE_COLUMNS,
    LOAD_INSTANT,
    clean_customer_columns,
    clean_sales_columns,
    silver_customers,
)
from tessera.operators.conform import conform, limit_text, stamp_load_time
from tessera.schemas import layer_schemas, schema
from tessera.sources.bronze import BRONZE_TABLES, FEED_COLUMNS, bronze_ddl, read_table
from tessera.sources.feeds import FEED_FIELD_COUNTS, FIELD_COLUMNS, as_feed_rows, classify, latest_copies
from tessera.sources.csv import type_bronze
from tessera.storage.layers import Warehouse, job_warehouse
from tessera.storage.workspace import fresh_folder

def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def ingest_delivery_quarantine(lines: DataFrame) -> DataFrame:
    """Every delivered data line once, with status 'loaded' or 'quarantined' and the
    first problem found (blank, quote, field_count, too_long, bad_id)."""
    return classify(latest_copies(lines)).select("feed", "file_name", "line_no", "status", "reason", "line")


def land_lines(spark: SparkSession, lines: DataFrame, warehouse: str) -> DataFrame:
    """Append loaded lines to the bronze landing table and quarantined lines (with their
    reasons) to a quarantine table. Lines already landed by an earlier run are skipped
    and each append is one atomic job commit, so a rerun never lands a line twice.
    Returns the classified lines of this run's input."""
    return _land_classified(spark, _classified_once(spark, lines), warehouse)


def _classified_once(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """The classified lines, written so that several targets can read them."""
    path = fresh_folder(spark, "classified_lines")
    classify(latest_copies(lines)).write.parquet(path)
    return spark.read.parquet(path)


def _land_classified(spark: SparkSession, classified: DataFrame, warehouse: str) -> DataFrame:
    loaded_path, quarantine_path = f"{warehouse}/bronze/landed_lines", f"{warehouse}/bronze/quarantined_lines"
    new = classified
    for path in (loaded_path, quarantine_path):
        previous = _read_or_none(spark, path)
        if previous is not None:
            new = new.join(previous.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    loaded = with_field_columns_frame(new.where(F.col("status") == F.lit("loaded")))
    _append(loaded.select("feed", "file_name", "line_no", "arrived_at", *FIELD_COLUMNS), loaded_path)
    _append(
        new.where(F.col("status") == F.lit("quarantined")).select(
            "feed", "file_name", "line_no", "arrived_at", "reason", "line"
        ),
        quarantine_path,
    )
    return classified.select("feed", "file_name", "line_no", "status", "reason", "line")


def with_field_columns_frame(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.get(F.col("fields"), i) for i, c in enumerate(FIELD_COLUMNS)})


def _append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def _append_new_lines(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Append the rows whose (file_name, line_no) the table does not hold yet, in one
    commit marked with a load id, and return them as read back from the table."""
    previous = _read_or_none(spark, path)
    if previous is not None:
        rows = rows.join(previous.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    load, columns = uuid.uuid4().hex, rows.columns
    _append(rows.withColumn("load_id", F.lit(load)), path)
    return spark.read.parquet(path).where(F.col("load_id") == F.lit(load)).select(columns)


def ingest_delivery_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered data line once, with status 'loaded' or 'quarantined' and the first
    problem found (blank, quote, field_count, too_long, bad_id)."""
    warehouse, lines = job_warehouse(spark), read_table(spark, folder, "feed_lines")
    classified = _classified_once(spark, lines)
    _append_to_feeds(warehouse, "lines", classified)
    return _land_classified(spark, classified, warehouse.root)


def file_verdicts(classified: DataFrame) -> DataFrame:
    """Per delivered file: accepted, or rejected with the problem of its first bad line."""
    first_bad = F.min_by(F.col("reason"), F.when(F.col("reason").isNotNull(), F.col("line_no")))
    return classified.groupBy("feed", "file_name").agg(
        F.count(F.col("reason")).alias("bad_lines"), first_bad.alias("reason")
    ).withColumn("accepted", F.col("bad_lines") == F.lit(0))


def load_bronze(spark: SparkSession, lines: DataFrame, warehouse: str) -> DataFrame:
    """Land whole delivered files into bronze: a file with any malformed data line is
    rejected entirely and listed with its reason. Lines already landed by an earlier run
    are skipped, so a rerun adds nothing and a late line of a landed file is added alone.
    Returns the rows landed by this run."""
    classified = classify(latest_copies(lines)).persist()
    verdicts = file_verdicts(classified)
    accepted = verdicts.where("accepted").select("file_name")
    rows = with_field_columns_frame(classified.join(accepted, "file_name", "left_semi"))
    landed = _append_new_lines(
        spark, rows.select("feed", "file_name", "line_no", *FIELD_COLUMNS), f"{warehouse}/bronze/delivered_files"
    )
    verdicts.where(~F.col("accepted")).select("feed", "file_name", "reason").write.parquet(
        f"{warehouse}/bronze/rejected_files/run={uuid.uuid4().hex}"
    )
    classified.unpersist()
    return landed


def _append_to_feeds(warehouse: Warehouse, label: str, classified: DataFrame) -> DataFrame:
    """Append loaded lines to the published bronze table of their feed. Rows keep their
    file name and line number, so each table records which lines it holds; those are
    skipped, and a feed's new lines become visible in one commit."""
    appended = []
    for feed in FEED_FIELD_COUNTS:
        current = warehouse.read("bronze", feed, schema=f"{bronze_ddl(feed)}, file_name STRING, line_no BIGINT")
        done = current.where(F.col("file_name").isNotNull()).select("file_name", "line_no")
        rows = as_feed_rows(classified, feed).join(done, ["file_name", "line_no"], "left_anti")
        run, _ = warehouse.append_to_table("bronze", label, feed, type_bronze(rows, feed, keep=("file_name", "line_no")))
        written = warehouse.read_written("bronze", run, feed)
        appended.append(written.select(F.lit(feed).alias("feed"), "file_name", "line_no"))
    return reduce(lambda a, b: a.unionByName(b), appended)


def append_files_to_bronze(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append every accepted delivered file (all its data lines well formed) to the
    published bronze table of its feed, exactly once per line. Returns (feed, file_name,
    line_no) of the rows appended."""
    classified = classify(latest_copies(lines)).persist()
    accepted = file_verdicts(classified).where("accepted").select("file_name")
    appended = _append_to_feeds(warehouse, "files", classified.join(accepted, "file_name", "left_semi"))
    classified.unpersist()
    return appended


def append_lines_to_bronze(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append every loaded delivered line (quarantined ones are left out) to the
    published bronze table of its feed, exactly once. Returns (feed, file_name, line_no)
    of the rows appended."""
    classified = classify(latest_copies(lines)).persist()
    appended = _append_to_feeds(warehouse, "lines", classified)
    classified.unpersist()
    return appended


def create_layers(warehouse: Warehouse) -> None:
    """Create the bronze, silver and gold layers with an empty table for each declared
    one; tables that exist stay as they are."""
    warehouse.create_tables("bronze", {name: StructType.fromDDL(bronze_ddl(name)) for name in BRONZE_TABLES})
    for layer in ("silver", "gold"):
        warehouse.create_tables(layer, layer_schemas(layer))


def load_bronze_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land whole delivered files into bronze: a file with any malformed data line is rejected
    entirely and listed with its reason."""
    warehouse, lines = job_warehouse(spark), read_table(spark, folder, "feed_lines")
    create_layers(warehouse)
    append_files_to_bronze(warehouse, lines)
    load_bronze(spark, lines, warehouse.root)
    return landed_files(spark, lines, warehouse.root)


def landed_files(spark: SparkSession, lines: DataFrame, warehouse: str) -> DataFrame:
    """All landed lines of the files in ``lines`` that are accepted, whichever run landed them."""
    accepted = file_verdicts(classify(latest_copies(lines))).where("accepted").select("file_name")
    landed = spark.read.parquet(f"{warehouse}/bronze/delivered_files").drop("load_id")
    return landed.join(accepted, "file_name", "left_semi").select("feed", "file_name", "line_no", *FIELD_COLUMNS)


def delivery_file_report(lines: DataFrame) -> DataFrame:
    """Per delivered file: deliveries (arrivals of its header), data lines, quarantined
    lines, arrival span and lines that arrived over a day after the first header."""
    per_line = lines.groupBy("feed", "file_name", "line_no").agg(F.min("arrived_at").alias("_first"))
    header = lines.where(F.col("line_no") == F.lit(1)).groupBy(F.col("file_name").alias("_f")).agg(
        F.countDistinct("arrived_at").alias("deliveries"), F.min("arrived_at").alias("_h")
    )
    spans = lines.groupBy(F.col("file_name").alias("_s")).agg(
        F.min("arrived_at").alias("first_arrival"), F.max("arrived_at").alias("last_arrival")
    )
    quarantined = classify(latest_copies(lines)).where(F.col("status") == F.lit("quarantined")).groupBy(
        F.col("file_name").alias("_q")
    ).agg(F.count(F.lit(1)).alias("_quarantined"))
    data = per_line.where(F.col("line_no") > F.lit(1)).join(header, F.col("file_name") == F.col("_f"), "left")
    late = F.col("_first") > F.col("_h") + F.expr("INTERVAL 24 HOURS")
    per_file = data.groupBy(F.col("file_name").alias("_d")).agg(
        F.count(F.lit(1)).alias("data_lines"), F.count(F.when(late, F.lit(1))).alias("late_lines")
    )
    files = lines.select("file_name", "feed").distinct()
    out = (
        files.join(header, F.col("file_name") == F.col("_f"), "left")
        .join(per_file, F.col("file_name") == F.col("_d"), "left")
        .join(quarantined, F.col("file_name") == F.col("_q"), "left")
        .join(spans, F.col("file_name") == F.col("_s"), "left")
    )
    return out.select(
        "file_name", "feed",
        F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce(F.col("_quarantined"), F.lit(0)).cast("bigint").alias("quarantined"),
        "first_arrival", "last_arrival",
        F.coalesce(F.col("late_lines"), F.lit(0)).cast("bigint").alias("late_lines"),
    )


def delivery_file_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: deliveries (arrivals of its header), data lines, quarantined lines,
    arrival span and lines that arrived over a day after the first header."""
    return delivery_file_report(read_table(spark, folder, "feed_lines"))


def length_limit_violations(bronze: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Text values longer than the column limit (trailing spaces tolerated) in the
    bronze tables and in the fields of delivered data lines."""
    limit = codes.MAX_TEXT_LENGTH
    frames = []
    for table in BRONZE_TABLES:
        df = bronze[table]
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text_cols]))
        frames.append(
            df.select(cells.alias("kv")).select(
                F.lit(table).alias("source"), "kv.column_name", F.lit(None).cast("bigint").alias("line_no"), "kv.value"
            )
        )
    # Lines cut short or with more fields than their feed has are checked too.
    parsed = classify(latest_copies(lines)).withColumn(
        "fields", F.coalesce("fields", split_fields(strip_line_end(F.col("line"))))
    )
    names = {feed: F.array(*[F.lit(c) for c in FEED_COLUMNS[feed]]) for feed in FEED_FIELD_COUNTS}
    name_array = F.when(F.col("feed") == F.lit("crm_cust_info"), names["crm_cust_info"]).otherwise(
        names["crm_sales_details"]
    )
    fields = parsed.select(
        F.col("file_name").alias("source"), "line_no", name_array.alias("_names"), F.posexplode("fields").alias("_pos", "value")
    )
    frames.append(
        fields.select("source", F.get(F.col("_names"), F.col("_pos")).alias("column_name"), "line_no", "value")
    )
    values = reduce(lambda a, b: a.unionByName(b), frames)
    return values.where(F.length(F.rtrim(F.col("value"))) > F.lit(limit)).select(
        "source", "column_name", "line_no", "value", F.length("value").alias("length")
    )


def length_limit_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Text values longer than the column limit (trailing spaces tolerated) in the bronze
    tables and in the fields of delivered data lines."""
    from tessera.sources.bronze import read_bronze

    return length_limit_violations(read_bronze(spark, folder), read_table(spark, folder, "feed_lines"))


def delivered_customers(lines: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Customer records from loaded lines of the customer feed, with a usable id and a
    valid ISO create date, as raw bronze columns plus arrival and line number."""
    return usable_customers(classify(lines if deduplicated else latest_copies(lines)))


def usable_customers(classified: DataFrame) -> DataFrame:
    """The customer records among classified lines that have an id and a valid date."""
    rows = as_feed_rows(classified, "crm_cust_info")
    date = parse_iso_date("cst_create_date", lenient=True)
    usable = F.trim(F.col("cst_id")).isNotNull() & (F.trim(F.col("cst_id")) != F.lit("")) & date.isNotNull()
    return rows.where(usable).withColumn("cst_id", F.trim(F.col("cst_id")).cast("bigint")).withColumn(
        "cst_create_date", date
    )


def _upsert_order():
    return [
        F.col("cst_create_date").desc_nulls_first(),
        F.col("_priority").asc(),
        F.col("arrived_at").desc_nulls_last(),
        F.col("line_no").desc_nulls_last(),
    ] + [F.col(c).asc_nulls_last() for c in CUSTOMER_TIE_COLUMNS]


def customer_upsert(bronze: DataFrame, delivered: DataFrame, as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    """Cleaned customers after merging delivered records: per id the newest record
    wins (undated counts as newest); on equal dates a delivered record beats the bronze
    one, later arrivals beat earlier ones. ``source`` tells where the winner came from."""
    from tessera.operators.dedup import latest_per_key

    cols = ["cst_id", *CUSTOMER_TIE_COLUMNS, "cst_create_date"]
    old = bronze.where(F.col("cst_id").isNotNull()).select(
        *[c for c in cols if c != "cst_create_date"], parse_iso_date("cst_create_date").alias("cst_create_date"),
        F.lit(None).cast("timestamp").alias("arrived_at"), F.lit(None).cast("bigint").alias("line_no"),
        F.lit(1).alias("_priority"), F.lit("bronze").alias("source"),
    )
    new = delivered.select(
        *cols, "arrived_at", "line_no", F.lit(0).alias("_priority"), F.lit("delivery").alias("source")
    )
    winners = latest_per_key(old.unionByName(new), ["cst_id"], _upsert_order())
    cleaned = stamp_load_time(clean_customer_columns(winners), as_of)
    return conform(cleaned, schema("silver.crm_cust_info").add("source", "string"))


def merge_customers(warehouse, delivered: DataFrame, as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    """Merge delivered customer records into the published silver customer table in
    place: per id the newest record wins, a delivered record beats the table's row on
    the same date, later arrivals beat earlier ones. Only the customer table is
    replaced; the other silver tables are carried over. Merging the same delivery again
    yields the same table. Returns the new customer table."""
    from tessera.operators.dedup import latest_per_key

    cols = [f.name for f in schema("silver.crm_cust_info").fields]
    current = warehouse.read("silver", "crm_cust_info").select(
        *cols, F.lit(None).cast("timestamp").alias("arrived_at"), F.lit(None).cast("bigint").alias("line_no"),
        F.lit(1).alias("_priority"),
    )
    new = stamp_load_time(clean_customer_columns(delivered), as_of).select(
        *cols, "arrived_at", "line_no", F.lit(0).alias("_priority")
    )
    winners = latest_per_key(current.unionByName(new), ["cst_id"], _upsert_order()).select(*cols)
    run, _ = warehouse.replace_tables("silver", "merge", {"crm_cust_info": winners})
    warehouse.publish_views("silver", run, ["crm_cust_info"])
    return warehouse.read("silver", "crm_cust_info", run)


def customer_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned customers after merging delivered records: per id the newest record wins
    (undated counts as newest); on equal dates a delivered record beats the bronze one, later
    arrivals beat earlier ones."""
    merged = customer_upsert(
        read_table(spark, folder, "crm_cust_info"), delivered_customers(read_table(spark, folder, "feed_lines"))
    )
    warehouse = job_warehouse(spark)
    run = warehouse.new_run("upsert")
    warehouse.write_table("silver", run, "customer_winners", merged)
    winners = warehouse.read_written("silver", run, "customer_winners")
    warehouse.refresh_table("silver", "crm_cust_info", limit_text(winners.drop("source")))
    return winners


CHANGE_COLUMNS = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date")


def customer_change_capture(bronze: DataFrame, delivered: DataFrame, as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    """Each delivered customer id classified against the cleaned customer table as
    'insert', 'update' (with the changed columns) or 'unchanged'."""
    from tessera.operators.dedup import latest_per_key

    order = [F.col("cst_create_date").desc_nulls_first(), F.col("arrived_at").desc(), F.col("line_no").desc()]
    newest = clean_customer_columns(latest_per_key(delivered, ["cst_id"], order))
    current = silver_customers(bronze, as_of).select(
        F.col("cst_id").alias("_id"), *[F.col(c).alias(f"_old_{c}") for c in CHANGE_COLUMNS]
    )
    joined = newest.join(current, F.col("cst_id") == F.col("_id"), "left")
    diffs = [F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in CHANGE_COLUMNS]
    changed = F.concat_ws(",", *diffs)
    kind = (
        F.when(F.col("_id").isNull(), F.lit("insert"))
        .when(changed != F.lit(""), F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(
        "cst_id", kind.alias("change_type"),
        F.when(F.col("_id").isNull(), F.lit("")).otherwise(changed).alias("changed_columns"),
    )


def customer_change_capture_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered customer id classified against the cleaned customer table as 'insert',
    'update' (with the changed columns) or 'unchanged'."""
    return customer_change_capture(
        read_table(spark, folder, "crm_cust_info"), delivered_customers(read_table(spark, folder, "feed_lines"))
    )


def _is_int_text(c: str):
    t = F.trim(F.col(c))
    return t.isNull() | t.try_cast("bigint").isNotNull()


def can_be_typed() -> Column:
    """Whether a raw order line follows the sales rules: its customer id, dates and
    measures are integer text (or NULL), and no date is impossible."""
    numeric = [_is_int_text(c) for c in ("sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
                                         "sls_sales", "sls_quantity", "sls_price")]
    qty_int = F.trim(F.col("sls_quantity")).isNull() | F.trim(F.col("sls_quantity")).try_cast("int").isNotNull()
    ok = reduce(lambda a, b: a & b, numeric) & qty_int
    for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"):
        t = F.col(c)
        checked = t.isNull() | (F.trim(t).try_cast("bigint") == F.lit(0)) | (F.length(t) != F.lit(8))
        iso = F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2))
        ok = ok & (checked | (t.rlike("^[0-9]{8}$") & iso.try_cast("date").isNotNull()))
    return ok


def delivered_sales(lines: DataFrame, deduplicated: bool = False) -> tuple[DataFrame, DataFrame]:
    """Loaded order lines split into (parseable, skipped), see ``can_be_typed``.
    Pass ``deduplicated`` when each (file, line) already occurs once (as in a stream)."""
    rows = as_feed_rows(classify(lines if deduplicated else latest_copies(lines)), "crm_sales_details")
    flagged = rows.withColumn("_ok", can_be_typed())
    return flagged.where("_ok").drop("_ok"), flagged.where(~F.col("_ok")).drop("_ok")


def sales_incremental_append(
    lines: DataFrame, as_of: dt.datetime = LOAD_INSTANT, deduplicated: bool = False
) -> DataFrame:
    """Delivered order lines cleaned by the sales rules, one row per delivered line,
    with the file name and line number they came from."""
    good, _ = delivered_sales(lines, deduplicated)
    typed = stamp_load_time(clean_sales_columns(good), as_of)
    fields = schema("silver.crm_sales_details").fields
    return typed.select("file_name", "line_no", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def append_sales(spark: SparkSession, lines: DataFrame, warehouse: str, as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    """Append delivered order lines to the cleaned sales table exactly once per (file,
    line); skipped lines are listed in a table of their own. Returns the rows appended."""
    appended = _append_new_lines(
        spark, sales_incremental_append(lines, as_of), f"{warehouse}/silver/crm_sales_details_appended"
    )
    list_skipped_sales(lines, warehouse)
    return appended


def list_skipped_sales(lines: DataFrame, warehouse: str) -> None:
    """Write the delivered order lines that cannot be typed to a table of their own."""
    _, skipped = delivered_sales(lines)
    skipped.write.parquet(f"{warehouse}/silver/crm_sales_details_skipped_lines/run={uuid.uuid4().hex}")


def append_sales_to_silver(warehouse: Warehouse, lines: DataFrame, as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    """Append delivered order lines to the published silver sales table, exactly once.

    The appended rows keep their file name and line number, so the table itself records
    which lines it holds: lines already in it are skipped, and the rows and that record
    become visible together in one commit of the silver layer. Returns the rows appended."""
    silver_ddl = schema("silver.crm_sales_details").simpleString()[len("struct<"):-1].replace(":", " ")
    current = warehouse.read("silver", "crm_sales_details", schema=f"{silver_ddl}, file_name STRING, line_no BIGINT")
    done = current.where(F.col("file_name").isNotNull()).select("file_name", "line_no")
    rows = sales_incremental_append(lines, as_of).join(done, ["file_name", "line_no"], "left_anti")
    run, _ = warehouse.append_to_table("silver", "append", "crm_sales_details", rows)
    return warehouse.read_written("silver", run, "crm_sales_details")


def sales_incremental_append_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered order lines cleaned by the sales rules, one row per delivered line, with the
    file name and line number they came from."""
    warehouse, lines = job_warehouse(spark), read_table(spark, folder, "feed_lines")
    list_skipped_sales(lines, warehouse.root)
    return append_sales_to_silver(warehouse, lines)



# Reference SQL (DuckDB dialect) for the delivery jobs. FEED_LINES_SQL classifies every
# delivered data line once (latest copy), as relation ``r`` with parsed ``fields``.
FEED_LINES_SQL = r"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY arrived_at DESC, line)
    AS rn FROM feed_lines) t WHERE rn = 1),
p AS (SELECT *, regexp_replace(line, '\r$', '') AS t FROM d WHERE line_no > 1),
q AS (SELECT *, list_transform(regexp_extract_all(',' || t, ',((?:[^,"]|"(?:[^"]|"")*(?:"|$))*)', 1),
    lambda x: CASE WHEN x = '' THEN NULL WHEN position('"' IN x) = 0 THEN x
      ELSE array_to_string(list_transform(regexp_extract_all(x, '"(?:[^"]|"")*(?:"|$)|[^"]+'),
        lambda s: CASE WHEN s[1] = '"' THEN replace(regexp_replace(s, '^"((?:[^"]|"")*)"?$', '\1'), '""', '"') ELSE s END), '')
      END) AS fields FROM p),
r AS (SELECT * REPLACE (list_transform(fields,
    lambda v: CASE WHEN length(rtrim(v, ' ')) <= 50 THEN left(v, 50) ELSE v END) AS fields), CASE WHEN trim(t, ' ') = '' THEN 'blank'
    WHEN (length(t) - length(replace(t, '"', ''))) % 2 = 1 THEN 'quote'
    WHEN len(fields) <> CASE feed WHEN 'crm_cust_info' THEN 7 WHEN 'crm_sales_details' THEN 9 END THEN 'field_count'
    WHEN coalesce(list_bool_or(list_transform(fields, lambda v: length(rtrim(v, ' ')) > 50)), false) THEN 'too_long'
    WHEN feed = 'crm_cust_info' AND fields[1] IS NOT NULL AND TRY_CAST(trim(fields[1], ' ') AS BIGINT) IS NULL
      THEN 'bad_id' END AS reason FROM q)"""

INGEST_DELIVERY_QUARANTINE_SQL = FEED_LINES_SQL + """
SELECT feed, file_name, line_no, CASE WHEN reason IS NULL THEN 'loaded' ELSE 'quarantined' END AS status, reason, line
FROM r"""

LOAD_BRONZE_SQL = FEED_LINES_SQL + """
SELECT feed, file_name, line_no, fields[1] AS c1, fields[2] AS c2, fields[3] AS c3, fields[4] AS c4, fields[5] AS c5,
  fields[6] AS c6, fields[7] AS c7, fields[8] AS c8, fields[9] AS c9
FROM r WHERE file_name NOT IN (SELECT file_name FROM r WHERE reason IS NOT NULL)"""

DELIVERY_FILE_REPORT_SQL = FEED_LINES_SQL + """
, h AS (SELECT file_name, count(DISTINCT arrived_at) AS deliveries, min(arrived_at) AS h FROM feed_lines
  WHERE line_no = 1 GROUP BY 1),
l AS (SELECT file_name, line_no, min(arrived_at) AS first FROM feed_lines WHERE line_no > 1 GROUP BY 1, 2),
files AS (SELECT file_name, any_value(feed) AS feed, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
  FROM feed_lines GROUP BY 1)
SELECT f.file_name, f.feed, coalesce(h.deliveries, 0) AS deliveries,
  (SELECT count(*) FROM l WHERE l.file_name = f.file_name) AS data_lines,
  (SELECT count(*) FROM r WHERE r.file_name = f.file_name AND r.reason IS NOT NULL) AS quarantined,
  CAST(f.first_arrival AS TIMESTAMP) AS first_arrival, CAST(f.last_arrival AS TIMESTAMP) AS last_arrival,
  (SELECT count(*) FROM l WHERE l.file_name = f.file_name AND l.first > h.h + INTERVAL 24 HOUR) AS late_lines
FROM files f LEFT JOIN h USING (file_name)"""

SALES_INCREMENTAL_APPEND_SQL = FEED_LINES_SQL + r"""
, s AS (SELECT file_name, line_no, fields[1] AS sls_order_nm, fields[2] AS sls_prd_key, fields[3] AS sls_cust_id,
    fields[4] AS sls_order_dt, fields[5] AS sls_ship_dt, fields[6] AS sls_due_dt, fields[7] AS sls_sales,
    fields[8] AS sls_quantity, fields[9] AS sls_price
  FROM r WHERE feed = 'crm_sales_details' AND reason IS NULL),
ok AS (SELECT * FROM s WHERE
  (trim(sls_cust_id, ' ') IS NULL OR TRY_CAST(trim(sls_cust_id, ' ') AS BIGINT) IS NOT NULL)
  AND (trim(sls_sales, ' ') IS NULL OR TRY_CAST(trim(sls_sales, ' ') AS BIGINT) IS NOT NULL)
  AND (trim(sls_quantity, ' ') IS NULL OR TRY_CAST(trim(sls_quantity, ' ') AS INTEGER) IS NOT NULL)
  AND (trim(sls_price, ' ') IS NULL OR TRY_CAST(trim(sls_price, ' ') AS BIGINT) IS NOT NULL)
  AND (sls_order_dt IS NULL OR (TRY_CAST(trim(sls_order_dt, ' ') AS BIGINT) IS NOT NULL AND
    (TRY_CAST(trim(sls_order_dt, ' ') AS BIGINT) = 0 OR length(sls_order_dt) <> 8 OR try_strptime(sls_order_dt, '%Y%m%d') IS NOT NULL)))
  AND (sls_ship_dt IS NULL OR (TRY_CAST(trim(sls_ship_dt, ' ') AS BIGINT) IS NOT NULL AND
    (TRY_CAST(trim(sls_ship_dt, ' ') AS BIGINT) = 0 OR length(sls_ship_dt) <> 8 OR try_strptime(sls_ship_dt, '%Y%m%d') IS NOT NULL)))
  AND (sls_due_dt IS NULL OR (TRY_CAST(trim(sls_due_dt, ' ') AS BIGINT) IS NOT NULL AND
    (TRY_CAST(trim(sls_due_dt, ' ') AS BIGINT) = 0 OR length(sls_due_dt) <> 8 OR try_strptime(sls_due_dt, '%Y%m%d') IS NOT NULL)))),
n AS (SELECT *, CAST(trim(sls_sales, ' ') AS BIGINT) AS sv, CAST(trim(sls_quantity, ' ') AS BIGINT) AS qv,
  CAST(trim(sls_price, ' ') AS BIGINT) AS pv FROM ok)
SELECT file_name, line_no, sls_order_nm, sls_prd_key, CAST(trim(sls_cust_id, ' ') AS BIGINT) AS sls_cust_id,
  CASE WHEN sls_order_dt IS NULL OR CAST(trim(sls_order_dt, ' ') AS BIGINT) = 0 OR length(sls_order_dt) <> 8 THEN NULL
    ELSE CAST(try_strptime(sls_order_dt, '%Y%m%d') AS DATE) END AS sls_order_dt,
  CASE WHEN sls_ship_dt IS NULL OR CAST(trim(sls_ship_dt, ' ') AS BIGINT) = 0 OR length(sls_ship_dt) <> 8 THEN NULL
    ELSE CAST(try_strptime(sls_ship_dt, '%Y%m%d') AS DATE) END AS sls_ship_dt,
  CASE WHEN sls_due_dt IS NULL OR CAST(trim(sls_due_dt, ' ') AS BIGINT) = 0 OR length(sls_due_dt) <> 8 THEN NULL
    ELSE CAST(try_strptime(sls_due_dt, '%Y%m%d') AS DATE) END AS sls_due_dt,
  CASE WHEN sv IS NULL OR sv <= 0 OR sv <> qv * abs(pv) THEN qv * abs(pv) ELSE sv END AS sls_sales,
  CAST(qv AS INTEGER) AS sls_quantity,
  CASE WHEN pv IS NULL OR pv <= 0 THEN sv // nullif(qv, 0) ELSE pv END AS sls_price,
  TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM n"""

DELIVERED_CUSTOMERS_SQL = FEED_LINES_SQL + r"""
, dc AS (SELECT file_name, line_no, arrived_at, CAST(trim(fields[1], ' ') AS BIGINT) AS cst_id, fields[2] AS cst_key,
    fields[3] AS cst_firstname, fields[4] AS cst_lastname, fields[5] AS cst_marital_status, fields[6] AS cst_gndr,
    CAST(try_strptime(trim(fields[7], ' '), '%Y-%m-%d') AS DATE) AS cst_create_date
  FROM r WHERE feed = 'crm_cust_info' AND reason IS NULL AND coalesce(trim(fields[1], ' '), '') <> ''
    AND try_strptime(trim(fields[7], ' '), '%Y-%m-%d') IS NOT NULL)"""

_CLEAN_CUSTOMER_SQL = """cst_id, cst_key,
  CASE WHEN coalesce(trim(cst_firstname, ' '), '') = '' THEN 'n/a' ELSE trim(cst_firstname, ' ') END AS cst_firstname,
  CASE WHEN coalesce(trim(cst_lastname, ' '), '') = '' THEN 'n/a' ELSE trim(cst_lastname, ' ') END AS cst_lastname,
  CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
  CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
  cst_create_date"""

CUSTOMER_UPSERT_SQL = DELIVERED_CUSTOMERS_SQL + f"""
, cand AS (
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
    CAST(strptime(trim(cst_create_date, ' '), '%Y-%m-%d') AS DATE) AS cst_create_date, NULL::TIMESTAMPTZ AS arrived_at,
    NULL::BIGINT AS line_no, 1 AS pri, 'bronze' AS source FROM crm_cust_info WHERE cst_id IS NOT NULL
  UNION ALL
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date, arrived_at,
    line_no, 0, 'delivery' FROM dc),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS FIRST, pri,
    arrived_at DESC NULLS LAST, line_no DESC NULLS LAST, cst_key NULLS LAST, cst_firstname NULLS LAST,
    cst_lastname NULLS LAST, cst_marital_status NULLS LAST, cst_gndr NULLS LAST) AS rn FROM cand) t WHERE rn = 1)
SELECT {_CLEAN_CUSTOMER_SQL}, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date, source FROM w"""

CUSTOMER_CHANGE_CAPTURE_SQL = (
    "WITH " + ",\n".join(
        f"{n} AS ({q})" for n, q in __import__("tessera.plans.silver", fromlist=["SILVER_SQL"]).SILVER_SQL.items()
        if n == "silver_customers"
    )
    + ",\n" + DELIVERED_CUSTOMERS_SQL.strip()[len("WITH "):] + f"""
, nw AS (SELECT {_CLEAN_CUSTOMER_SQL} FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY
    cst_create_date DESC NULLS FIRST, arrived_at DESC, line_no DESC) AS rn FROM dc) t WHERE rn = 1),
j AS (SELECT n.*, s.cst_id AS old_id,
  concat_ws(',',
    CASE WHEN n.cst_key IS DISTINCT FROM s.cst_key THEN 'cst_key' END,
    CASE WHEN n.cst_firstname IS DISTINCT FROM s.cst_firstname THEN 'cst_firstname' END,
    CASE WHEN n.cst_lastname IS DISTINCT FROM s.cst_lastname THEN 'cst_lastname' END,
    CASE WHEN n.cst_marital_status IS DISTINCT FROM s.cst_marital_status THEN 'cst_marital_status' END,
    CASE WHEN n.cst_gndr IS DISTINCT FROM s.cst_gndr THEN 'cst_gndr' END,
    CASE WHEN n.cst_create_date IS DISTINCT FROM s.cst_create_date THEN 'cst_create_date' END) AS changed
  FROM nw n LEFT JOIN silver_customers s ON n.cst_id = s.cst_id)
SELECT cst_id, CASE WHEN old_id IS NULL THEN 'insert' WHEN changed <> '' THEN 'update' ELSE 'unchanged' END AS change_type,
  CASE WHEN old_id IS NULL THEN '' ELSE changed END AS changed_columns FROM j"""
)


def _length_sql() -> str:
    parts = []
    for table in BRONZE_TABLES:
        for c in FEED_COLUMNS[table]:
            if c in ("cst_id", "prd_id", "prd_cost"):
                continue
            parts.append(
                f"SELECT '{table}' AS source, '{c}' AS column_name, NULL::BIGINT AS line_no, {c} AS value FROM {table}"
            )
    bronze = "\nUNION ALL\n".join(parts)
    return FEED_LINES_SQL + f"""
, b AS ({bronze}),
f AS (SELECT file_name AS source, CASE feed WHEN 'crm_cust_info' THEN
    ['cst_id', 'cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr', 'cst_create_date'][pos]
    ELSE ['sls_order_nm', 'sls_prd_key', 'sls_cust_id', 'sls_order_dt', 'sls_ship_dt', 'sls_due_dt', 'sls_sales',
      'sls_quantity', 'sls_price'][pos] END AS column_name, line_no, value
  FROM (SELECT file_name, feed, line_no, unnest(fields) AS value, generate_subscripts(fields, 1) AS pos FROM r) u),
a AS (SELECT * FROM b UNION ALL SELECT * FROM f)
SELECT source, column_name, line_no, value, CAST(length(value) AS INTEGER) AS length FROM a
WHERE length(rtrim(value, ' ')) > 50"""


LENGTH_LIMIT_VIOLATIONS_SQL = _length_sql()
