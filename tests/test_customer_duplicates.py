"""Possible duplicates against a comparison of all pairs."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest

from tessera.operators.similar_text import similar_texts
from tessera.plans.customer_duplicates import possible_duplicate_customers
from tessera.plans.gold import customer_rows
from tessera.plans.silver import read_silver


def distance(one, other):
    row = list(range(len(other) + 1))
    for i, x in enumerate(one, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(other, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_similar_texts_equal_all_pairs(spark):
    draw = random.Random(5)
    texts = sorted({"".join(draw.choice("abé") for _ in range(draw.randint(0, 9))) for _ in range(220)})
    frame = spark.createDataFrame([(1, x) for x in texts] + [(2, texts[3]), (None, "a"), (1, None)], "g int, t string")
    for most in (1, 2, 3):
        found = [tuple(row)[1:] for row in similar_texts(frame, "g", "t", most).collect()]
        wanted = {(a, b): distance(a, b) for a, b in combinations(texts, 2)}
        assert sorted(found) == sorted((a, b, d) for (a, b), d in wanted.items() if d <= most)


@pytest.mark.parametrize("scale", ["sf_tiny", "sf_odd"])
def test_customers_equal_all_pairs(spark, request, scale):
    rows = customer_rows(read_silver(spark, request.getfixturevalue(scale)))
    born = defaultdict(set)
    for r in rows.collect():
        if r.birth_date and "n/a" not in (r.first_name, r.last_name):
            born[r.birth_date].add((r.customer_id, f"{r.first_name} {r.last_name}".lower()))
    wanted = {}
    for date in sorted(born, reverse=True):
        for (a, name_a), (b, name_b) in combinations(sorted(born[date]), 2):
            if a != b and (d := distance(name_a, name_b)) <= 2:
                wanted[a, b] = (date, name_a, name_b, d)
    found = possible_duplicate_customers(rows).collect()
    assert len(found) == len(wanted)
    assert {(r.customer_a, r.customer_b): tuple(r)[2:] for r in found} == wanted


def test_a_birth_date_of_very_many_customers(spark):
    """Made-up people born on one day, two of them nearly of one name, several of the same."""
    rows = [(i, f"Name{i * 7919:06d}", f"of{i * 104729 % 999983:06d}") for i in range(3000)]
    rows += [(9001, "Zoë", "Quill"), (9000, "ZOE", "quill"), (9002, "zoë", "quill")]
    born = dt.date(1970, 1, 1)
    table = spark.createDataFrame([(*r, born) for r in rows], "customer_id long, first_name string, last_name string, birth_date date")
    found = {(r.customer_a, r.customer_b): r.distance for r in possible_duplicate_customers(table.where("customer_id >= 9000")).collect()}
    assert found == {(9000, 9001): 1, (9000, 9002): 1, (9001, 9002): 0}
    assert possible_duplicate_customers(table).where("customer_a >= 9000").count() == 3
