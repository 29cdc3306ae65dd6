"""Components and abuse rings against plain searches."""

import random

from riskweave.operators.components import connected_components
from riskweave.plans.rings import LINK_COLUMNS, abuse_rings
from tests.conftest import data_dir, duck


def groups(nodes, ties):
    """Smallest node of each node's group, by search."""
    near = {n: set() for n in nodes}
    for a, b in ties:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(near):
        if start not in found:
            open_ = [start]
            while open_:
                n = open_.pop()
                if n not in found:
                    found[n] = start
                    open_ += near[n]
    return found


def test_components(spark):
    rng = random.Random(1)
    ties = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)]
    ties += [(i, i + 1) for i in range(1000, 1060)] + [(5000, i) for i in range(4000, 4100)] + [(7, 7)]
    got = connected_components(spark.createDataFrame([*ties, (None, 3)], "a bigint, b bigint"))
    want = groups({n for t in ties for n in t}, ties)
    linked = {n for a, b in ties if a != b for n in (a, b)}
    assert sorted(map(tuple, got.collect())) == sorted((n, want[n]) for n in linked)
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_rings(spark):
    for scale in ("sf0.001", "odd"):
        con = duck(data_dir(scale))
        users, ties = set(), []
        for log in ("op_train", "txn_train", "op_score", "txn_score"):
            rows = con.execute(f"SELECT * FROM {log}").df()
            users |= set(rows.UID.dropna().astype(int))
            for c in set(LINK_COLUMNS) & set(rows.columns):
                used = rows[["UID", c]].dropna().drop_duplicates()
                ties += [(c, v, int(u)) for u, v in zip(used.UID, used[c]) if v.strip()]
        first = {}
        for c, v, u in ties:
            first.setdefault((c, v), u)
        want = groups(users, [(u, first[c, v]) for c, v, u in ties])
        tags = dict(con.execute("SELECT UID, max(Tag) FROM tag_train GROUP BY UID").fetchall())
        got = abuse_rings(spark, data_dir(scale)).collect()
        assert {r.UID: r.ring for r in got} == want and len(got) == len(want)
        for r in got[:200]:
            own = [u for u in want if want[u] == r.ring]
            labels = [tags[u] for u in own if tags.get(u) is not None]
            assert (r.users, r.tagged, r.abusers) == (len(own), len(labels), sum(t == 1 for t in labels))
