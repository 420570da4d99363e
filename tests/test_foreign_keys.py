"""Foreign key candidates on small made-up tables; the reference SQL covers the warehouse."""

from tessera.plans.foreign_keys import foreign_key_candidates


def test_coverage_counts_repeats_and_kinds_stay_apart(spark):
    orders = spark.createDataFrame([(1, "1", "a"), (1, "2", None), (9, "", "a")], "customer long, code string, note string")
    customers = spark.createDataFrame([(1, "a"), (2, "a"), (None, "")], "id int, name string")
    found = {
        (r.table_name, r.column_name, r.ref_column): (r.filled, r.matched, r.coverage, r.ref_unique)
        for r in foreign_key_candidates({"orders": orders, "customers": customers}).collect()
    }
    assert found == {
        ("orders", "customer", "id"): (3, 2, 2 / 3, True), ("customers", "id", "customer"): (2, 1, 0.5, False),
        ("orders", "note", "name"): (2, 2, 1.0, False), ("customers", "name", "note"): (3, 2, 2 / 3, False),
        ("orders", "code", "name"): (3, 1, 1 / 3, False), ("customers", "name", "code"): (3, 1, 1 / 3, True),
    }
    doubled = foreign_key_candidates({"orders": orders.union(orders), "customers": customers}).where("table_name = 'orders'")
    assert {r.coverage for r in doubled.collect()} == {2 / 3, 1.0, 1 / 3}
    assert foreign_key_candidates({"orders": orders.limit(0), "customers": customers}).count() == 0
