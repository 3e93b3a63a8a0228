"""Tests for connected components and reachability, checked against brute-force references."""

import random

from tallywharf.operators.graph import connected_components, find_reachable_nodes
from tests.support import to_multiset, make_df

FLOW_SCHEMA = "sources array<string>, targets array<string>"


def test_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    chain_edges = [(f"chain{index}", f"chain{index + 1}") for index in range(60)]
    star_edges = [("hub", f"spoke{index}") for index in range(40)]
    random_edges = [
        tuple(rng.sample([f"n{index}" for index in range(60)], 2)) for _ in range(25)
    ]
    edges = chain_edges + star_edges + random_edges + random_edges[:5]

    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}

    labelled_nodes = connected_components(
        make_df(spark, [*edges, ("hub", "hub")], "a string, b string")
    ).collect()
    assert to_multiset(labelled_nodes) == to_multiset(
        (node, min(component)) for component in components for node in component
    )


def test_reachable_nodes_match_brute_force(spark):
    rng = random.Random(4)
    nodes = [f"n{index}" for index in range(60)]
    flows = [
        (rng.sample(nodes, rng.randrange(4)), rng.sample(nodes, rng.randrange(3)))
        for _ in range(70)
    ]
    seeds = [*nodes[:6], "unlinked"]

    nearest_seeds = {seed: (0, seed) for seed in seeds}
    for _ in nodes:
        for sources, targets in flows:
            for hops, origin in [
                nearest_seeds[source] for source in sources if source in nearest_seeds
            ]:
                for target in targets:
                    nearest_seeds[target] = min(
                        nearest_seeds.get(target, (len(nodes), "")), (hops + 1, origin)
                    )
    assert max(nearest_seeds.values())[0] >= 3

    seeds_df = make_df(spark, [(seed,) for seed in seeds * 2], "node string")
    reachable_df = find_reachable_nodes(
        seeds_df, make_df(spark, [*flows, *flows, (None, ["x"])], FLOW_SCHEMA)
    )
    assert to_multiset(reachable_df) == to_multiset(
        (node, *hops_and_origin) for node, hops_and_origin in nearest_seeds.items()
    )


def test_graph_without_edges(spark):
    assert (
        connected_components(make_df(spark, [], "a string, b string")).collect() == []
    )
    assert to_multiset(
        find_reachable_nodes(
            make_df(spark, [("a",)], "node string"), make_df(spark, [], FLOW_SCHEMA)
        )
    ) == to_multiset([("a", 0, "a")])
