from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from staffloom.operators import hierarchy
from staffloom.session import settings
from tests.support import LARGE_INPUT_CONF, collect_multiset, create_df


def line(length: int, top: int | None = None, first: int = 0) -> dict[int, int | None]:
    return {first: top} | {node: node - 1 for node in range(first + 1, first + length)}


def make_random_parent_map(seed: int) -> dict[int, int | None]:
    rng = Random(seed)
    return {
        node: rng.choice([None, 999, *rng.sample(range(150), 20)])
        for node in range(150)
    }


# Each iteration grows paths by a factor of 2 or 5, so chains of about 5 and 25 nodes test the termination condition.
FORESTS = {
    **{
        f"line of {length} beside a cycle": line(length) | {-1: -2, -2: -1}
        for length in (5, 6, 7, 26, 27)
    },
    "long tail below a long cycle": line(140, top=1039)
    | line(40, top=1039, first=1000),
    "long line below a missing parent": line(130, top=-7),
    "random": make_random_parent_map(1),
}
CASES = [
    *((name, "broadcast") for name in FORESTS),
    ("line of 5 beside a cycle", "shuffled"),
    ("random", "shuffled"),
]


def get_ancestor_path(parents: dict, node: int) -> list[int]:
    """Return the node and its ancestors, ending at a root, a missing parent or the first repeated node."""
    path = [node]
    while parents.get(path[-1]) is not None and path.count(path[-1]) == 1:
        path.append(parents[path[-1]])
    return path


def get_rooted_paths(parents: dict) -> list[list[int]]:
    paths = (get_ancestor_path(parents, node) for node in parents)
    return [path for path in paths if path[-1] in parents and parents[path[-1]] is None]


@pytest.fixture(params=CASES, ids=", ".join)
def parents(spark, request):
    name, join_strategy = request.param
    with settings(spark, LARGE_INPUT_CONF if join_strategy == "shuffled" else {}):
        yield FORESTS[name]


@pytest.fixture
def nodes(spark, parents):
    return create_df(
        spark,
        "id bigint, up bigint, name string",
        *((n, parent, f"é{n}") for n, parent in parents.items()),
    )


def test_paths(nodes, parents):
    expected = Counter(
        (path[0], len(path) - 1, " / ".join(f"é{node}" for node in reversed(path))[:40])
        for path in get_rooted_paths(parents)
    )
    assert (
        collect_multiset(
            hierarchy.with_paths(nodes, "id", "up", "name", " / ", 40),
            "id",
            "depth",
            "path",
        )
        == expected
    )


def test_subtree_totals(nodes, parents):
    descendants_by_node: dict[int, list[tuple[int, int]]] = {}
    for node, *ancestors in get_rooted_paths(parents):
        for distance, ancestor in enumerate(ancestors, 1):
            descendants_by_node.setdefault(ancestor, []).append((node, distance))
    expected = Counter(
        (
            node,
            sum(d == 1 for _, d in descendants),
            len(descendants),
            max(d for _, d in descendants),
            sum(n for n, _ in descendants),
        )
        for node, descendants in descendants_by_node.items()
    )
    assert (
        collect_multiset(hierarchy.subtree_totals(nodes, "id", "up", ids=F.col("id")))
        == expected
    )


def test_unreachable_nodes(nodes, parents):
    expected = Counter()
    for node in parents:
        *path, end = get_ancestor_path(parents, node)
        if end not in parents:
            expected[node, "missing_parent", end] = 1
        elif end in path:
            expected[
                node,
                "in_cycle" if end == node else "below_cycle",
                min(path[path.index(end) :]),
            ] = 1
    assert (
        collect_multiset(hierarchy.find_unreachable_nodes(nodes, "id", "up"))
        == expected
    )


def test_ancestors(spark, nodes, parents):
    start_ids = [max(node for node in parents if node < 1000), 3, 3, 4242, None]
    expected = {
        (node,)
        for start_id in start_ids
        for node in get_ancestor_path(parents, start_id)
        if node in parents
    }
    result_df = hierarchy.with_ancestors(
        create_df(spark, "id bigint", *zip(start_ids)), nodes, "id", "up"
    )
    assert collect_multiset(result_df) == Counter(expected)
