"""Operators for hierarchies of any depth, stored as an adjacency list with a unique ``key`` and a ``parent`` key.

Level-by-level traversal needs one pass per level and never terminates on a cycle, so these operators use pointer
jumping. Each node tracks a chain of ancestors, and each pass extends it with the chain of the node it points to.
This doubles the chain length, so a million levels take twenty passes. When the chains fit in a broadcast, hops
are very cheap and each pass performs four. Only non-leaf nodes take part in the iteration; leaves are attached
with a single join at the end.

A chains DataFrame has these columns:

- ``_node``: the chain's start node.
- ``_length``: the number of nodes in the chain, including the start node.
- ``_above``: the next ancestor beyond the chain, or null once the chain has reached the top of the hierarchy.
- ``_missing``: the topmost key, if it is a dangling parent reference that matches no row.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffloom.operators.joins import lookup_join
from staffloom.sources.scratch import fits_broadcast, materialize_unless_small, stored

_BROADCAST_HOPS = 4

# Per-column functions that merge (ancestor chain value, current chain value) when two chains are concatenated.
_MergeFunctions = Mapping[str, Callable[[Column, Column], Column]]


def with_paths(
    nodes: DataFrame, key: str, parent: str, label: str, separator: str, max_length: int
) -> DataFrame:
    """Return the nodes reachable from a root, with their ``depth`` and the ``path`` of labels from that root.

    A root has a null parent and depth 0. Paths are truncated to ``max_length`` code points.
    """
    merge_fns = {
        "_path": lambda prefix, suffix: F.substring(
            F.concat_ws(separator, prefix, suffix), 1, max_length
        )
    }
    labelled_nodes = nodes.withColumn("_path", F.col(label))
    chains = _init_chains(
        _distinct_parents(nodes, parent), labelled_nodes, key, parent, "_path"
    )
    chains = _iterate_until_resolved(chains, lambda df: _extend_chains(df, merge_fns))
    return (
        _attach_to_parent_chains(labelled_nodes, parent, chains, merge_fns)
        .filter(_is_rooted())
        .select(
            *nodes.columns,
            (F.col("_length") - 1).cast("int").alias("depth"),
            F.col("_path").alias("path"),
        )
    )


def find_unreachable_nodes(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """Return the nodes that are unreachable from any root, with ``cause`` and ``blocker`` columns.

    For the cause ``missing_parent``, the blocker is the dangling parent key. For ``in_cycle`` and
    ``below_cycle``, it is the minimum key in the cycle.
    """
    merge_fns = {"_lowest": F.least}
    chains = _init_chains(
        _distinct_parents(nodes, parent), nodes, key, parent
    ).withColumn("_lowest", F.col("_node"))
    chains = _iterate_until_resolved(chains, lambda df: _extend_chains(df, merge_fns))
    cyclic_chains, cycles = _find_cycles(
        chains.filter(F.col("_above").isNotNull()), merge_fns
    )
    with_cycle_id = lookup_join(
        cyclic_chains, cycles.toDF("_above", "_cycle"), "_above"
    )
    unreachable = with_cycle_id.unionByName(
        chains.filter(F.col("_missing").isNotNull()), allowMissingColumns=True
    )
    cause = (
        F.when(F.col("_missing").isNotNull(), "missing_parent")
        .when(F.col("_in_cycle"), "in_cycle")
        .otherwise("below_cycle")
    )
    return (
        lookup_join(
            nodes,
            materialize_unless_small(
                unreachable.select(F.col("_node").alias(parent), "_missing", "_cycle")
            ),
            parent,
            "inner",
        )
        .join(
            cycles.select(F.col("_node").alias(key), F.lit(True).alias("_in_cycle")),
            key,
            "left",
        )
        .select(
            key, cause.alias("cause"), F.coalesce("_missing", "_cycle").alias("blocker")
        )
    )


def subtree_totals(
    nodes: DataFrame, key: str, parent: str, **measures: Column
) -> DataFrame:
    """Aggregate over the descendants of each non-leaf node that is reachable from a root.

    The result has ``key``, ``children``, ``descendants``, ``height`` (1 if all descendants are direct children) and
    each of ``measures`` summed over the descendants. No ancestor-descendant closure table is built.
    """
    parent_totals = (
        nodes.dropna(subset=parent)
        .groupBy(F.col(parent).alias("_node"))
        .agg(
            F.count("*").alias("children"),
            *(F.sum(value).alias(name) for name, value in measures.items()),
        )
        .withColumns(
            {"descendants": F.col("children"), "height": F.lit(1).cast("bigint")}
        )
    )
    agg_exprs = [
        _own("children"),
        F.max(F.col("height") + F.col("_steps")).alias("height"),
        *(F.sum(name).alias(name) for name in ("descendants", *measures)),
    ]
    chains = _iterate_until_resolved(
        _init_chains(parent_totals, nodes, key, parent),
        lambda df: _propagate_totals_up(df, agg_exprs),
    )
    return chains.filter(_is_rooted()).select(
        F.col("_node").alias(key),
        "children",
        "descendants",
        F.col("height").cast("int"),
        *measures,
    )


def with_ancestors(
    start_nodes: DataFrame, nodes: DataFrame, key: str, parent: str
) -> DataFrame:
    """Return the keys in ``nodes`` that belong to ``start_nodes`` or their ancestors, including those in cycles.

    Only edges within ``nodes`` are followed, so traversal stops at any node that has been filtered out.
    """
    seeds = start_nodes.select(
        F.col(key).alias("_node"), F.lit(0).cast("bigint").alias("_distance")
    )
    candidates = (
        seeds.unionByName(
            nodes.select(F.col(parent).alias("_node")), allowMissingColumns=True
        )
        .groupBy("_node")
        .agg(F.min("_distance").alias("_distance"))
        .dropna(subset="_node")
    )
    chains = stored(
        _init_chains(candidates, nodes, key, parent).filter(F.col("_missing").isNull())
    )
    agg_exprs = [F.min(F.col("_distance") + F.col("_steps")).alias("_distance")]
    levels_covered = 1
    while True:
        chains, levels_covered = stored(
            _propagate_totals_up(chains, agg_exprs)
        ), levels_covered * (_hops_per_pass(chains) + 1)
        # Stop when the frontier is empty: any more distant ancestor would have to be reached through a frontier node.
        if chains.filter(F.col("_distance") == levels_covered - 1).isEmpty():
            return chains.dropna(subset="_distance").select(F.col("_node").alias(key))


def _is_rooted() -> Column:
    return F.col("_above").isNull() & F.col("_missing").isNull()


def _distinct_parents(nodes: DataFrame, parent: str) -> DataFrame:
    return nodes.select(F.col(parent).alias("_node")).dropna().distinct()


def _init_chains(
    start_nodes: DataFrame, nodes: DataFrame, key: str, parent: str, *value_cols: str
) -> DataFrame:
    edges = nodes.select(
        F.col(key).alias("_node"),
        F.col(parent).alias("_above"),
        F.lit(True).alias("_exists"),
        *value_cols,
    )
    missing_key = F.when(F.col("_exists").isNull(), F.col("_node"))
    return (
        start_nodes.join(edges, "_node", "left")
        .withColumns({"_length": F.lit(1).cast("bigint"), "_missing": missing_key})
        .drop("_exists")
    )


def _iterate_until_resolved(
    chains: DataFrame, step_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step_fn`` until every chain has reached the top of the hierarchy or is known to lead into a cycle."""
    chains = stored(chains)
    is_unresolved = F.col("_above").isNotNull()
    while True:
        chains = stored(step_fn(chains))
        max_unresolved_length, max_resolved_length = chains.agg(
            F.max(F.when(is_unresolved, F.col("_length"))),
            F.max(F.when(~is_unresolved, F.col("_length"))),
        ).first()
        # An unresolved acyclic chain would have an ancestor whose resolved chain has exactly the same length.
        if (
            max_unresolved_length is None
            or max_unresolved_length != max_resolved_length
        ):
            return chains


def _hops_per_pass(chains: DataFrame) -> int:
    return _BROADCAST_HOPS if fits_broadcast(chains) else 1


def _pointer_jump(
    df: DataFrame, chains: DataFrame, merge_fns: _MergeFunctions
) -> DataFrame:
    """Extend each row's chain with the chain that starts at its ``_above`` node."""
    ancestor_aliases = {
        name: f"_upper{name}" for name in ("_above", "_length", "_missing", *merge_fns)
    }
    joined_df = lookup_join(
        df,
        chains.select("_node", *ancestor_aliases).toDF(
            "_above", *ancestor_aliases.values()
        ),
        "_above",
    )
    updates = {
        "_above": F.col("_upper_above"),
        "_length": F.col("_length") + F.zeroifnull("_upper_length"),
        "_missing": F.coalesce("_upper_missing", "_missing"),
        **{
            name: merge(F.col(ancestor_aliases[name]), F.col(name))
            for name, merge in merge_fns.items()
        },
    }
    return joined_df.select(
        *(updates[name].alias(name) if name in updates else name for name in df.columns)
    )


def _extend_chains(chains: DataFrame, merge_fns: _MergeFunctions) -> DataFrame:
    """Run one pointer-jumping pass over the unresolved chains."""
    active_chains = chains.filter(F.col("_above").isNotNull())
    for _ in range(_hops_per_pass(chains)):
        active_chains = _pointer_jump(active_chains, chains, merge_fns)
    return active_chains.unionByName(chains.filter(F.col("_above").isNull()))


def _attach_to_parent_chains(
    nodes: DataFrame, parent: str, chains: DataFrame, merge_fns: _MergeFunctions
) -> DataFrame:
    initial_cols = {
        "_above": F.col(parent),
        "_length": F.lit(1),
        "_missing": F.lit(None),
    }
    return _pointer_jump(nodes.withColumns(initial_cols), chains, merge_fns)


def _own(column: str) -> Column:
    return F.max(F.when(F.col("_steps") == 0, F.col(column))).alias(column)


def _propagate_totals_up(chains: DataFrame, agg_exprs: Sequence[Column]) -> DataFrame:
    """Run one pass that propagates each node's aggregates to the ancestors it jumps to, ``_steps`` levels up.

    A node's aggregates cover as many descendant levels as its chain length. The partial aggregates it receives
    therefore cover exactly the subsequent level ranges, so nothing is double-counted.
    """
    extended_chains = chains
    targets = [F.struct("_node", F.lit(0).cast("bigint").alias("_steps"))]
    for hop in range(_hops_per_pass(chains)):
        target = F.struct(
            F.col("_above").alias("_node"), F.col("_length").alias("_steps")
        )
        extended_chains = _pointer_jump(
            extended_chains.withColumn(f"_stop{hop}", target), chains, {}
        )
        targets.append(F.col(f"_stop{hop}"))
    return (
        extended_chains.select(
            F.inline(F.array(*targets)), *chains.drop("_node").columns
        )
        .dropna(subset="_node")
        .groupBy("_node")
        .agg(_own("_above"), _own("_length"), _own("_missing"), *agg_exprs)
        .dropna(subset="_length")
    )


def _find_cycles(
    cyclic_chains: DataFrame, merge_fns: _MergeFunctions
) -> tuple[DataFrame, DataFrame]:
    """Extend chains until each ends inside its cycle. Return them and the cycle nodes with each cycle's minimum key.

    The chain endpoints are exactly the cycle nodes once another hop maps them one-to-one onto each other.
    The minimum keys have converged once that hop finds no smaller key.
    """
    while True:
        endpoints = cyclic_chains.join(
            cyclic_chains.select(F.col("_above").alias("_node")).distinct(),
            "_node",
            "left_semi",
        )
        next_hop = stored(
            _pointer_jump(
                endpoints.withColumn("_known", F.col("_lowest")),
                cyclic_chains,
                merge_fns,
            )
        )
        is_one_to_one = F.count_distinct("_above") == F.count("*")
        if next_hop.agg(
            is_one_to_one & (F.count_if(F.col("_lowest") < F.col("_known")) == 0)
        ).first()[0]:
            return cyclic_chains, next_hop.select("_node", "_lowest")
        cyclic_chains = stored(_extend_chains(cyclic_chains, merge_fns))
