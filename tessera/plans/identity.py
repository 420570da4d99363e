"""Customer identity resolution across the CRM and ERP feeds.

Raw identifiers are grouped into identities by transitive matching: identifiers whose
normalised forms are equal belong together, and CRM customer numbers recorded under
the same customer id belong together. Instead of listing every matching pair, each
identifier is attached to a node for its normalised form (and CRM numbers to a node for
their id); identities are the connected components of that graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.components import connected_labels
from tessera.sources.bronze import read_table


def normalise_identifier(c):
    """Trim spaces, upper-case, drop every '-', then drop a leading 'NAS' or 'NAX'."""
    return F.regexp_replace(F.replace(F.upper(F.trim(c)), F.lit("-"), F.lit("")), "^NA[SX]", "")


def customer_identity_resolution(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per (source, raw identifier) with its identity (the smallest normalised
    form in its component) and the number of raw identifiers in the identity."""
    nodes = (
        customers.select(F.lit("crm").alias("source"), F.col("cst_key").alias("raw_id"))
        .unionByName(demographics.select(F.lit("erp_demo").alias("source"), F.col("cid").alias("raw_id")))
        .unionByName(locations.select(F.lit("erp_loc").alias("source"), F.col("cid").alias("raw_id")))
        .where(F.col("raw_id").isNotNull())
        .distinct()
        .withColumn("form", normalise_identifier(F.col("raw_id")))
    )
    form_vertex = F.concat(F.lit("f:"), F.col("form"))
    id_links = customers.where(F.col("cst_key").isNotNull() & F.col("cst_id").isNotNull()).select(
        F.concat(F.lit("f:"), normalise_identifier(F.col("cst_key"))).alias("src"),
        F.concat(F.lit("i:"), F.col("cst_id").cast("string")).alias("dst"),
    ).distinct()
    vertices = (
        nodes.select(form_vertex.alias("v"), F.col("form").alias("label"))
        .unionByName(id_links.select(F.col("dst").alias("v"), F.lit(None).cast("string").alias("label")))
        .distinct()
    )
    labels = connected_labels(vertices, id_links)
    labelled = nodes.join(labels, form_vertex == F.col("v")).select("source", "raw_id", F.col("label").alias("identity_id"))
    sizes = labelled.groupBy(F.col("identity_id").alias("_id")).agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, F.col("identity_id") == F.col("_id")).drop("_id")


CUSTOMER_IDENTITY_RESOLUTION_SQL = r"""
WITH RECURSIVE nodes AS (
  SELECT DISTINCT source, raw_id, regexp_replace(replace(upper(trim(raw_id, ' ')), '-', ''), '^NA[SX]', '') AS form FROM (
    SELECT 'crm' AS source, cst_key AS raw_id FROM crm_cust_info
    UNION ALL SELECT 'erp_demo', cid FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc', cid FROM erp_loc_a101) t WHERE raw_id IS NOT NULL),
links AS (SELECT DISTINCT 'f:' || regexp_replace(replace(upper(trim(cst_key, ' ')), '-', ''), '^NA[SX]', '') AS a,
  'i:' || CAST(cst_id AS VARCHAR) AS b FROM crm_cust_info WHERE cst_key IS NOT NULL AND cst_id IS NOT NULL),
e AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(v, r) AS (
  SELECT DISTINCT 'f:' || form, 'f:' || form FROM nodes
  UNION
  SELECT e.b, reach.r FROM reach JOIN e ON reach.v = e.a),
lab AS (SELECT v, min(substring(r, 3)) AS identity_id FROM reach GROUP BY v),
out AS (SELECT n.source, n.raw_id, l.identity_id FROM nodes n JOIN lab l ON l.v = 'f:' || n.form)
SELECT source, raw_id, identity_id, count(*) OVER (PARTITION BY identity_id) AS component_size FROM out"""


def customer_identity_resolution_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (source, raw identifier) with its identity (the smallest normalised form in
    its component) and the number of raw identifiers in the identity."""
    return customer_identity_resolution(
        read_table(spark, folder, "crm_cust_info"),
        read_table(spark, folder, "erp_cust_az12"),
        read_table(spark, folder, "erp_loc_a101"),
    )
