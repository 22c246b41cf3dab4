from collections import defaultdict
from itertools import pairwise
from random import Random

from plantstack.operators import graphs
from tests.support import assert_same_rows


def _group_by_label(labels_df):
    groups = defaultdict(list)
    for node, root in labels_df.collect():
        groups[root].append(node)
    assert all(root in nodes for root, nodes in groups.items())
    return sorted(map(sorted, groups.values()))


def test_connected_components_of_chain_star_and_cycle(frame):
    nodes = Random(0).sample(range(2**62, 2**62 + 10_000), 1500)
    chain = nodes[:1000]
    star = nodes[1000:1490]
    cycle = nodes[1490:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairwise(cycle + cycle),
    ]
    components_df = graphs.connected_components(frame("a bigint, b bigint", edges))
    assert _group_by_label(components_df) == sorted(map(sorted, [chain, star, cycle]))


def test_members_are_grouped_transitively_by_shared_links(frame):
    chain = [(f"m{n}", f"link {n + step}") for n in range(100) for step in (0, 1)]
    star = [(f"c{n}", "everywhere") for n in range(300)]
    isolated = [("alone", "own"), ("alone", "own"), ("x", None), ("y", None)]
    groups_df = graphs.group_by_shared_links(
        frame("member string, link string", chain + star + isolated)
    )
    assert _group_by_label(groups_df) == [
        sorted({member for member, _ in component}) for component in (star, chain)
    ]


def test_ancestors_handles_deep_hierarchies_and_cycles(frame):
    parents = {n: n + 1 for n in range(150)} | {150: 140, 200: 200, 201: None}
    expected = set()
    for node in parents:
        ancestor = parents[node]
        while ancestor not in (None, node) and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = parents[ancestor]
    assert_same_rows(
        graphs.ancestors(frame("area int, parent int", list(parents.items()))), expected
    )


def test_star_centered_on_max_node_id_converges_in_few_passes(frame, monkeypatch):
    passes, contract = [], graphs._contract
    monkeypatch.setattr(
        graphs,
        "_contract",
        lambda edges, pass_no: passes.append(pass_no) or contract(edges, pass_no),
    )
    star_df = frame("a bigint, b bigint", [(leaf, 5000) for leaf in range(5000)])
    assert (
        _group_by_label(graphs.connected_components(star_df)) == [list(range(5001))]
        and len(passes) <= 4
    )
