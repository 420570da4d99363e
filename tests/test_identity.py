"""Identity resolution against a brute-force union-find on hand-built identifiers."""

from tessera.plans.identity import customer_identity_resolution


def normalise(x):
    y = x.strip(" ").upper().replace("-", "")
    return y[3:] if y.startswith(("NAS", "NAX")) else y


def brute_force(crm, demo, loc):
    nodes = {("crm", k) for _, k in crm if k} | {("erp_demo", c) for c in demo if c} | {("erp_loc", c) for c in loc if c}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    def union(a, b):
        parent[find(a)] = find(b)

    for s, r in nodes:
        union(("node", s, r), ("form", normalise(r)))
    for i, k in crm:
        if i is not None and k:
            union(("node", "crm", k), ("id", i))
    groups = {}
    for s, r in nodes:
        groups.setdefault(find(("node", s, r)), []).append((s, r))
    out = {}
    for members in groups.values():
        ident = min(normalise(r) for _, r in members)
        for m in members:
            out[m] = (ident, len(members))
    return out


def test_identity_components(spark):
    # Made-up identifiers: a customer known under two numbers, prefixed and dashed ERP ids.
    crm = [(1, "CR0001"), (1, "CR0009"), (2, "CR0002"), (None, "CR0003"), (3, None)]
    demo = ["NASCR0001", "naxCR0009 ", "CR0004", "NAXCR0002"]
    loc = ["CR-0009", "CR-0002-", "CR-0005"]
    c = spark.createDataFrame(crm, "cst_id bigint, cst_key string")
    d = spark.createDataFrame([(x,) for x in demo], "cid string")
    lo = spark.createDataFrame([(x,) for x in loc], "cid string")
    got = {(r.source, r.raw_id): (r.identity_id, r.component_size) for r in customer_identity_resolution(c, d, lo).collect()}
    assert got == brute_force(crm, demo, loc)
