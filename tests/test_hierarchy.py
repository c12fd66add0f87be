"""Request trees and reporting lines: orphans, cycles, deep chains."""

from cuadra.operators import hierarchy

# A made-up request forest: two roots, a chain, an orphan, a self-parent,
# a two-request cycle and a request hanging below that cycle.
EDGES = [
    ("R1", None), ("R2", ""), ("A", "R1"), ("B", "A"), ("C", "A"), ("D", "R2"),
    ("O", "MISSING"), ("P", " R1"), ("S", "S"), ("X", "Y"), ("Y", "X"), ("Z", "X"), ("W", "O"),
]


def _requests(spark, edges=EDGES):
    return spark.createDataFrame([(i, p) for i, p in edges], "doc_id string, id_pedimento_padre string")


def _brute_chain(edges, start):
    parent = dict(edges)
    seen, chain, cur = {start}, [], start
    while True:
        p = parent.get(cur)
        if p is None or p == "":
            return chain, "root"
        if p not in parent:
            return chain, "missing"
        if p in seen:
            return chain, "cycle"
        chain.append(p)
        seen.add(p)
        cur = p


def test_chains_match_brute_force(spark):
    got = {r["id"]: (list(r["anc"]), r["state"]) for r in hierarchy.ancestor_chains(
        _requests(spark).selectExpr("doc_id AS id", "id_pedimento_padre AS parent")).collect()}
    for node, _ in EDGES:
        assert got[node] == _brute_chain(EDGES, node), node


def test_tree_flatten_preorder(spark):
    rows = sorted(hierarchy.tree_flatten(_requests(spark)).collect(), key=lambda r: r["posicion"])
    assert [r["id_pedimento"] for r in rows] == ["R1", "A", "B", "C", "R2", "D"]
    assert [r["nivel"] for r in rows] == [0, 1, 2, 2, 0, 1]
    assert [r["tiene_hijos"] for r in rows] == [True, True, False, False, True, False]
    collapsed = hierarchy.tree_flatten(_requests(spark), collapsed=["A"]).collect()
    assert sorted(r["id_pedimento"] for r in collapsed) == ["A", "D", "R1", "R2"]


def test_integrity(spark):
    got = {r["id_pedimento"]: (r["problema"], r["raiz_rota"])
           for r in hierarchy.request_tree_integrity(_requests(spark)).collect()}
    assert got == {"O": ("orphan", None), "P": ("orphan", None), "S": ("self_parent", None),
                   "X": ("cycle", None), "Y": ("cycle", None), "Z": ("broken_chain", "X"),
                   "W": ("broken_chain", "O")}


def test_closure_adds_ancestors_only(spark):
    matches = spark.createDataFrame([("B",), ("Z",)], "id_pedimento string")
    got = {r["id_pedimento"]: r["es_match"]
           for r in hierarchy.ancestor_closure(_requests(spark), matches).collect()}
    assert got == {"B": True, "A": False, "R1": False, "Z": True, "X": False, "Y": False}


def test_deep_chain_has_no_depth_limit(spark):
    edges = [("N0", None)] + [(f"N{i}", f"N{i - 1}") for i in range(1, 300)]
    rows = hierarchy.tree_flatten(_requests(spark, edges)).collect()
    levels = {r["id_pedimento"]: (r["nivel"], r["posicion"]) for r in rows}
    assert levels["N299"] == (299, 300)
    assert len(rows) == 300


def test_manager_chain(spark):
    # Made-up users and managers.
    users = spark.createDataFrame(
        [("boss", ""), ("mid", "boss"), ("dev", "mid"), ("lost", "ghost"), ("a", "b"), ("b", "a"),
         ("me", "me"), ("top", None)], "doc_id string, id_reporta_a string")
    got = {r["id_usuario"]: (r["niveles"], r["cima"], r["estado"])
           for r in hierarchy.manager_chain(users).collect()}
    assert got == {"boss": (0, "boss", "ok"), "mid": (1, "boss", "ok"), "dev": (2, "boss", "ok"),
                   "lost": (0, "lost", "roto"), "a": (1, "b", "ciclo"), "b": (1, "a", "ciclo"),
                   "me": (0, "me", "ciclo"), "top": (0, "top", "ok")}


def test_chain_results_survive_repartition(spark, sf001):
    from cuadra.sources.tables import Tables
    reqs = Tables(spark, sf001).work_requests
    a = sorted(map(tuple, hierarchy.tree_flatten(reqs).collect()))
    b = sorted(map(tuple, hierarchy.tree_flatten(reqs.repartition(7)).collect()))
    assert a == b


def test_search_with_ancestors_with_and_without_predicates(spark):
    from cuadra.plans.registers import search_with_ancestors
    reqs = spark.createDataFrame(
        [("R1", None, "raíz", None), ("A", "R1", "hijo", ["#x"]), ("B", "A", "nieto", None), ("C", "Q", "huérfano", None)],
        "doc_id string, id_pedimento_padre string, titulo string, tags_pedimento array<string>")
    everything = {r["id_pedimento"]: r["es_match"] for r in search_with_ancestors(reqs).collect()}
    assert everything == {"R1": True, "A": True, "B": True, "C": True}
    got = {r["id_pedimento"]: r["es_match"] for r in search_with_ancestors(reqs, {"texto": "niet"}).collect()}
    assert got == {"B": True, "A": False, "R1": False}


def test_parent_without_title_counts(spark):
    """Made-up requests: the parent has no title, so it isn't reported itself."""
    from cuadra.operators import hierarchy
    from cuadra.sources import registers as reg
    from cuadra.sources.schemas import TABLE_SCHEMAS
    schema = TABLE_SCHEMAS["work_requests"]
    row = lambda **given: tuple(given.get(f.name) for f in schema.fields)
    raw = spark.createDataFrame([
        row(doc_id="P", linea_negocio="Vida", fec_inicio="2024-02-01", fec_fin="2024-03-01"),
        row(doc_id="C", titulo="child", id_pedimento_padre="P", linea_negocio="Autos", fec_inicio="2024-01-01")], schema)
    requests, stored = reg.conform_requests(raw), reg.requests_with_defaults(raw)
    assert [tuple(r) for r in hierarchy.period_containment(requests, stored).collect()] == [("C", "P", True, False)]
    assert [tuple(r) for r in hierarchy.inherit_from_parent(requests, stored).collect()] == [("C", "Vida", "", True)]
