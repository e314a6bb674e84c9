from shelfgauge.operators.hierarchy import index_hierarchy, index_rollup
from shelfgauge.sources.tables import INDEX_TREE, RAW_INDEX
from tests.support.compare import values


def make_node_chain(prefix, length, top):
    """Build a parent-child chain of nodes, with ``top`` as the first node's parent."""
    parents = [top, *(f"{prefix}{n}" for n in range(length - 1))]
    return [
        {"item_code": f"{prefix}{n}", "parent_code": code}
        for n, code in enumerate(parents)
    ]


def test_hierarchy_classifies_deep_chains_as_rooted_orphan_or_loop(tables):
    nodes = [
        *make_node_chain("r", 70, top=None),
        *make_node_chain("o", 33, top="unknown"),
        *make_node_chain("c", 9, top="c8"),
        *make_node_chain("t", 5, top="c3"),
        *make_node_chain("s", 1, top="s0"),
    ]
    hierarchy_df = index_hierarchy(tables.add(INDEX_TREE, *nodes))
    nodes_by_code = {row.item_code: row for row in hierarchy_df.collect()}
    assert len(nodes_by_code) == len(nodes)
    for code, node in nodes_by_code.items():
        assert node.state == {"r": "ROOTED", "o": "ORPHAN"}.get(code[0], "LOOP")
        assert node.depth == (int(code[1:]) if code[0] == "r" else None)
    assert nodes_by_code["r69"].path == "/".join(f"r{n}" for n in range(70))
    assert {code for code, node in nodes_by_code.items() if node.is_leaf} == {
        "r69",
        "o32",
        "t4",
    }


def test_rollup_aggregates_leaves_and_ignores_intermediate_nodes(tables):
    items = [
        ("all", None, None, None),
        ("food", "all", 50, 999),
        ("rice", "food", 3, 100),
        ("tea", "food", 1, 120),
        ("soap", "all", 4, 90),
        ("free", "all", 0, 500),
    ]
    nodes = (
        {"item_code": code, "parent_code": parent, "weight": w}
        for code, parent, w, _ in items
    )
    versions = (
        {"item_code1": code, "data_value": value} for code, _, _, value in items
    )
    rollup_df = index_rollup(
        tables.add(INDEX_TREE, *nodes), tables.add(RAW_INDEX, *versions)
    )
    assert values(
        rollup_df, "item_code", "leaves", "rebuilt_value", "published_value"
    ) == [
        ("all", 3, 97.5, None),
        ("food", 2, 105.0, 999),
    ]
