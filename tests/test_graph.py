from __future__ import annotations

from itertools import pairwise
from random import Random

from tests.builders import make_df, values
from tillhouse.operators.graph import connected_components


def test_connected_components_of_long_chains_hubs_and_cycles(spark):
    nodes = Random(1).sample(range(1000), 400)
    shuffled_chain = nodes[:150]
    sorted_chain = sorted(nodes[150:250])
    hub = nodes[250:390]
    cycle = nodes[390:399]
    edges = [
        *pairwise(shuffled_chain),
        *pairwise(sorted_chain),
        *[(node, max(hub)) for node in hub],
        *pairwise([*cycle, *cycle]),
        (nodes[399], nodes[399]),
    ]
    result_df = connected_components(
        make_df(spark, [{"a": a, "b": b} for a, b in edges], "a int, b int")
    )
    components = (shuffled_chain, sorted_chain, hub, cycle)
    assert values(result_df, "node", "root") == sorted(
        (node, min(component))
        for component in components
        for node in sorted(component)[1:]
    )
