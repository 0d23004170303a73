"""Merkle manifests for datasets: one root digest, plus an inclusion proof for every row.

The rows of each source are the leaves of one tree, and the subroots of all sources are the leaves of another. Each
group of ``fanout`` consecutive nodes is reduced to the SHA-256 of their hex digests until a single node remains.

A tree is partitioned into aligned blocks of ``fanout ** levels`` nodes. A block stores each level as one string, so a
parent is the hash of a fixed-width substring, and a node's siblings are the substrings on either side of it. The block
roots become the nodes of the next tier, until one is left. No task holds more than one block of a tree at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffloom.operators.joins import lookup_join
from staffloom.operators.ordering import assign_row_numbers
from staffloom.sources.scratch import stored

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_HEX_LENGTH = 64
_PROOF_TYPE = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout. ``fanout`` affects the digests; ``levels`` per block only affects how work is partitioned."""

    fanout: int = 3
    levels: int = 4

    def __post_init__(self):
        if self.fanout < 2 or self.levels < 1:
            raise ValueError(
                "A tree needs a fanout of 2 or more, and a block at least one level"
            )


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row's ``fields``, each encoded as ``<byte length>:<value>``, or as ``-`` if null."""

    def encode_field(value: Column) -> Column:
        return F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )

    return F.sha2(
        F.concat(*(encode_field(F.col(name).cast("string")) for name in fields)), 256
    )


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Build one manifest entry per row: ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    The proof lists the ``left`` and ``right`` siblings at every level from the leaf up. Leaves are sorted by ``doc_id``
    and sources by their bytes, both ascending with nulls first. Ties are broken by digest, and each duplicate row gets
    its own leaf. Columns outside ``fields`` are ignored, whatever their names. Empty input gives an empty manifest.
    """
    return _build_manifest_entries(docs, leaf_digest(fields), F.struct("doc_id"), shape)


def audit_copy(
    docs: DataFrame,
    copy_columns: Mapping[str, str],
    fields: Sequence[str] = LEAF_FIELDS,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Build the manifest of ``docs`` and check a copy held in the same rows, adding ``folded_root`` and ``verified``.

    ``copy_columns`` maps a subset of ``fields`` to the columns that hold the copy's values.
    """
    copy_leaf = leaf_digest([copy_columns.get(name, name) for name in fields]).alias(
        "copy_leaf"
    )
    manifest = _build_manifest_entries(
        docs, leaf_digest(fields), F.struct("doc_id", copy_leaf), shape
    )
    recomputed = manifest.withColumn(
        "folded_root", folded_root(F.col("copy_leaf"), F.col("proof"))
    )
    return recomputed.withColumn(
        "verified", F.col("folded_root") == F.col("root")
    ).drop("copy_leaf")


def verify_documents(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Verify each row against ``root`` using the proofs in ``manifest``, returning ``doc_id``, ``leaf`` and ``verified``.

    Only ``root`` needs to be trusted. Modified rows, added rows and rows with a forged proof fail verification.
    """
    verified_leaves = (
        manifest.filter(folded_root(F.col("leaf"), F.col("proof")) == root)
        .select("leaf")
        .distinct()
    )
    leaves = stored(docs.select("doc_id", leaf_digest(fields).alias("leaf")))
    joined = lookup_join(
        leaves, verified_leaves.withColumn("verified", F.lit(True)), "leaf"
    )
    return joined.select(
        "doc_id", "leaf", F.col("verified").isNotNull().alias("verified")
    )


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from ``leaf`` and its inclusion ``proof``."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all siblings in ``proof``, concatenated from the leaf up and from left to right."""
    return F.sha2(
        F.concat_ws(
            "", F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
        ),
        256,
    )


def _build_manifest_entries(
    docs: DataFrame, leaf: Column, entry: Column, shape: TreeShape
) -> DataFrame:
    def mark_as_root(root_df: DataFrame) -> DataFrame:
        return root_df.withColumns(
            {
                "subroot": root_df["node"],
                "root": root_df["node"],
                "proof": F.array().cast(_PROOF_TYPE),
            }
        )

    def combine_subroots(subroots: DataFrame) -> DataFrame:
        ordered = assign_row_numbers(
            subroots.select(F.col("tree").alias("entry"), "node"),
            ["entry.source"],
            "index",
            first=0,
        )
        proofs = _with_proofs(
            ordered.rows.withColumn("tree", F.lit("")),
            ordered.count,
            shape,
            mark_as_root,
        )
        return proofs.withColumns(
            {"tree": F.col("entry"), "index": F.lit(0), "subroot": F.col("node")}
        )

    # Wrapping the source in a struct makes the join key null-safe. The row id lets duplicate rows span partitions.
    row_id = F.monotonically_increasing_id().alias("serial")
    leaves = stored(
        docs.select(
            F.struct("source").alias("tree"),
            leaf.alias("node"),
            entry.alias("entry"),
            row_id,
        )
    )
    numbered = assign_row_numbers(
        leaves, ["tree.source", "entry.doc_id", "node", "serial"], "place"
    ).rows
    tree_stats = stored(
        numbered.groupBy("tree").agg(
            F.min("place").alias("first"), F.count("*").alias("size")
        )
    )
    nodes = lookup_join(numbered, tree_stats, "tree", origin=leaves).withColumn(
        "index", F.col("place") - F.col("first")
    )
    proofs = _with_proofs(
        nodes, tree_stats.agg(F.max("size")).first()[0] or 0, shape, combine_subroots
    )
    return proofs.select(
        "entry.*",
        "tree.source",
        F.col("node").alias("leaf"),
        "subroot",
        "root",
        "proof",
    )


def _with_proofs(
    nodes: DataFrame,
    max_nodes: int,
    shape: TreeShape,
    resolve_roots: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows with ``tree``, ``index``, ``node`` and ``entry`` columns.

    ``max_nodes`` is an upper bound on the nodes per tree. ``resolve_roots`` adds the same columns to each tree's root.
    """
    block_size = shape.fanout**shape.levels
    blocks = stored(_blocks(nodes, shape))
    block_roots = blocks.select(
        "tree", F.col("block").alias("index"), F.element_at("levels", -1).alias("node")
    )
    if max_nodes > block_size:
        block_proofs = _with_proofs(
            block_roots.withColumn("entry", F.lit(0)),
            -(-max_nodes // block_size),
            shape,
            resolve_roots,
        )
    else:
        block_proofs = resolve_roots(block_roots)

    def build_node(entry: Column, position: Column) -> Column:
        return F.struct(
            (F.col("block") * block_size + position).alias("index"),
            _slice_level(F.col("levels")[0], position, F.lit(1)).alias("node"),
            entry.alias("entry"),
            _sibling_proof_steps(position, shape).alias("steps"),
        )

    return (
        blocks.join(
            block_proofs.select(
                "tree", F.col("index").alias("block"), "subroot", "root", "proof"
            ),
            ["tree", "block"],
        )
        .select(
            "tree",
            "subroot",
            "root",
            "proof",
            F.inline_outer(F.transform("entries", build_node)),
        )
        .withColumn("proof", F.concat("steps", "proof"))
        .drop("steps")
    )


def _blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Return one row per ``tree`` and ``block`` with its ``entries`` and ``levels``. The last level is the block root."""

    def append_parent_level(levels: Column, _: Column) -> Column:
        level = F.element_at(levels, -1)
        fanout = F.lit(shape.fanout)
        last_index = (F.octet_length(level) / _DIGEST_HEX_LENGTH).cast("int") - 1
        parents = F.transform(
            F.sequence(F.lit(0), last_index, fanout),
            lambda i: F.sha2(_slice_level(level, i, fanout), 256),
        )
        # Block 0 is full whenever more blocks follow, so a single node here must be the root of the whole tree.
        is_tree_root = (F.col("block") == 0) & (last_index == 0)
        return F.when(is_tree_root, levels).otherwise(
            F.array_append(levels, F.concat_ws("", parents))
        )

    block = F.expr(f"index DIV {shape.fanout**shape.levels}").alias("block")
    members = F.sort_array(F.collect_list(F.struct("index", "node", "entry"))).alias(
        "members"
    )
    levels = F.aggregate(
        F.lit(list(range(shape.levels))),
        F.array(F.concat_ws("", "members.node")),
        append_parent_level,
    )
    grouped = nodes.groupBy("tree", block).agg(members)
    return grouped.select(
        "tree", "block", F.col("members.entry").alias("entries"), levels.alias("levels")
    )


def _sibling_proof_steps(position: Column, shape: TreeShape) -> Column:
    """Return the proof steps from the node at ``position`` in a block up to the block root."""
    subtree_sizes = F.lit([shape.fanout**height for height in range(shape.levels)])

    def build_step(level: Column, height: Column) -> Column:
        index = (position / subtree_sizes[height]).cast("int")
        left_count = index % shape.fanout
        left = _slice_level(level, index - left_count, left_count)
        right = _slice_level(level, index + 1, shape.fanout - 1 - left_count)
        return F.struct(left.alias("left"), right.alias("right"))

    return F.transform(F.slice("levels", 1, F.size("levels") - 1), build_step)


def _slice_level(level: Column, start: Column, count: Column) -> Column:
    return F.substring(
        level, start * _DIGEST_HEX_LENGTH + 1, count * _DIGEST_HEX_LENGTH
    )
