"""Connected components of long paths, which need several rounds."""

import random

from keepwell.operators.components import connected_components


def test_paths_find_their_smallest_node(spark):
    ids = random.Random(1).sample(range(60), 60)
    edges = [(ids[i], ids[i + 1]) for i in range(59) if i % 20 != 19]  # three paths of twenty nodes
    got = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {node: min(ids[k // 20 * 20:k // 20 * 20 + 20]) for k, node in enumerate(ids)}
