"""Estimates stay within their stated bounds; samples and exports keep their promises."""

import math
import tempfile

from pyspark.sql import functions as F

from tessera.jobs import JOBS
from tessera.plans import estimates
from tessera.plans.customer_reports import stratified_order_sample
from tessera.plans.gold import gold_from_bronze
from tessera.plans.loads import export_fact_by_month
from tessera.plans.sales_reports import order_summary
from tests.support import duck


def test_distinct_customers_within_bounds(spark, sf_small):
    exact = {r[0]: r[1] for r in duck(sf_small).execute(estimates.EXACT_DISTINCT_CUSTOMERS_BY_MONTH_SQL).fetchall()}
    got = JOBS["approx_distinct_customers_by_month"].run(spark, sf_small).collect()
    assert {r.month for r in got} == set(exact)
    for r in got:
        e = exact[r.month]
        assert r.approx_customers == e if e < 100 else abs(r.approx_customers - e) <= 0.05 * e


def test_order_value_percentiles_within_rank_bound(spark, sf_small):
    values = {}
    for year, amount in duck(sf_small).execute(estimates.EXACT_ORDER_VALUES_BY_YEAR_SQL).fetchall():
        values.setdefault(year, []).append(amount)
    for r in JOBS["approx_order_value_quantiles"].run(spark, sf_small).collect():
        xs = sorted(v for v in values[r.year] if v is not None)
        assert r.orders == len(values[r.year])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - math.ceil(q * len(xs))) for k in ranks) <= 0.01 * len(xs)


def test_stratified_sample_is_uniform_size_and_repeatable(spark, sf_small):
    g = gold_from_bronze(spark, sf_small)
    first = stratified_order_sample(g, per_country=25, seed=7).collect()
    again = stratified_order_sample(g, per_country=25, seed=7).collect()
    assert sorted(first, key=repr) == sorted(again, key=repr)
    orders = order_summary(g).where(F.col("customer_key").isNotNull())
    d = g.dim_customers.select(F.col("customer_key").alias("k"), "country")
    per_country = {r.country: r["count"] for r in orders.join(d, F.col("customer_key") == F.col("k")).groupBy("country").count().collect()}
    picked = {}
    for r in first:
        picked.setdefault(r.country, set()).add(r.order_number)
    assert {c: len(v) for c, v in picked.items()} == {c: min(n, 25) for c, n in per_country.items()}


def test_export_round_trip(spark, sf_tiny):
    fact = gold_from_bronze(spark, sf_tiny).fact_sales
    path = tempfile.mkdtemp(prefix="tessera-export-") + "/fact"
    counts = {(r.year, r.month): r.rows for r in export_fact_by_month(fact, path).collect()}
    back = spark.read.parquet(path)
    assert sum(counts.values()) == fact.count() == back.count()
    cols = fact.columns
    assert sorted(map(tuple, back.select(*cols).collect()), key=repr) == sorted(map(tuple, fact.collect()), key=repr)
