"""Request forests with random orphans, self-parents and cycles: the Spark
walks against a brute-force walk in Python."""

import random

import pytest

from cuadra.operators import hierarchy


def random_forest(seed, n=250):
    rnd = random.Random(seed)
    ids = [f"N{i:03d}" for i in range(n)]
    edges = []
    for i, node in enumerate(ids):
        r = rnd.random()
        if r < 0.12:
            parent = rnd.choice([None, ""])
        elif r < 0.17:
            parent = f"GHOST{i}"
        elif r < 0.19:
            parent = node
        elif r < 0.25:
            parent = rnd.choice(ids)
        else:
            parent = ids[rnd.randrange(0, i)] if i else None
        edges.append((node, parent))
    return edges


def brute_chain(parent, start):
    seen, chain, cur = {start}, [], start
    while True:
        p = parent[cur]
        if p is None or p == "":
            return chain, "root"
        if p not in parent:
            return chain, "missing"
        if p in seen:
            return chain, "cycle"
        chain.append(p)
        seen.add(p)
        cur = p


def brute_preorder(edges):
    children = {}
    for node, p in edges:
        children.setdefault(p, []).append(node)
    roots = sorted(n for n, p in edges if p is None or p == "")
    out = []

    def visit(node, level):
        kids = sorted(children.get(node, []))
        out.append((node, level, bool(kids)))
        for k in kids:
            visit(k, level + 1)
    for r in roots:
        visit(r, 0)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_forest(spark, seed):
    edges = random_forest(seed)
    parent = dict(edges)
    reqs = spark.createDataFrame(edges, "doc_id string, id_pedimento_padre string")
    chains = {r["id"]: (list(r["anc"]), r["state"], r["on_cycle"]) for r in hierarchy.ancestor_chains(
        reqs.selectExpr("doc_id AS id", "id_pedimento_padre AS parent")).collect()}
    for node in parent:
        chain, state = brute_chain(parent, node)
        assert chains[node][:2] == (chain, state), node
        on_cycle = state == "cycle" and (parent[chain[-1]] == node if chain else parent[node] == node)
        assert chains[node][2] == on_cycle, node
    flat = sorted(hierarchy.tree_flatten(reqs).collect(), key=lambda r: r["posicion"])
    assert [(r["id_pedimento"], r["nivel"], r["tiene_hijos"]) for r in flat] == brute_preorder(edges)
    assert [r["posicion"] for r in flat] == list(range(1, len(flat) + 1))
    shown = {r["id_pedimento"] for r in flat}
    problems = {r["id_pedimento"] for r in hierarchy.request_tree_integrity(reqs).collect()}
    assert problems == set(parent) - shown
