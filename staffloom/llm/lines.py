"""Corpus-wide exact and near-duplicate line removal. Uses built-in Spark functions only.

A line is normalised to its words (letters, marks and digits) in lower case, joined by single spaces. Lines with
the same normalised form are one *variant*. Two variants are linked if their edit similarity meets the threshold. Only
the first line of each connected component is kept.

Only variants that share a bucket are compared, and every variant has two kinds of bucket. Buckets keyed on a few
shingles tolerate changed, inserted or reordered words. Buckets keyed on a few widely spaced characters tolerate
character errors so dense that hardly any shingle is intact. Similar variants that share a bucket always end up in
one group, regardless of bucket size. A large bucket of dissimilar lines, such as templated text, is spread over
many tasks, but its cost is quadratic in its size.

This finds near-duplicates with high probability. Short variants also go through a pigeonhole join with full recall.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffloom.llm.components import connected_components, with_root
from staffloom.llm.documents import document_key, let, unused_column_name, join_findings
from staffloom.llm.edit_distance import (
    max_allowed_edits,
    character_classes,
    character_counts,
    edit_distance_lower_bound,
    fails_pigeonhole_filter,
    may_be_similar,
    is_edit_similar,
)
from staffloom.llm.line_buckets import find_shared_buckets
from staffloom.operators.joins import tiled_skew_join, lookup_join, union_all
from staffloom.session import settings, shuffle_partitions
from staffloom.sources.scratch import briefly_stored, stored

SHORT_LINE_CHARS = 32

# Buckets with more pairs than this count as large: their pairs are tested in place instead of being shuffled.
MAX_BUCKET_PAIRS = 256
_TILE_LINES = 256

# Java's regex engine tests literal characters first, and far faster than a Unicode category.
_WORD = r"[[abcdefghijklmnopqrstuvwxyz][\p{L}\p{M}\p{N}]]+"
# Consume words that are already separated by single spaces in one match.
_WORDS = f"{_WORD}+(?: {_WORD}+)*+"

# Variants that share this many buckets are nearly always similar, so prefiltering them would be wasted work.
_LIKELY_DUPLICATE_BUCKETS = 4

# Up to this length, the edit distance DP table is small enough to compute directly.
_DP_TABLE_CHARS = 400


def drop_repeated_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Remove lines transitively linked to an earlier line from ``text``, and list their numbers in ``removed_lines``.

    Lines are ordered by ``doc_id`` (nulls last), then a hash of the text, then zero-based line number. A link requires
    ``1 - edit distance / longer length`` to be at least ``min_similarity``. Lines without words are always kept.

    All rows and other columns are preserved. A null text stays null, and a text that loses all its lines
    becomes empty. Rows with the same ``doc_id`` and ``text`` count as one document and get the same result.
    """
    # Shuffle files would otherwise accumulate until the next garbage collection, even though each step is materialised.
    with settings(
        docs.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        retained_lines = _first_line_per_group(docs, min_similarity)
        findings = stored(
            retained_lines.groupBy("document").agg(
                F.collect_list("number").alias("finding")
            )
        )
    retained_col = unused_column_name(docs)
    removed = F.col("removed_lines")

    def line_numbers_except(excluded: Column, doc_lines: Column) -> Column:
        return F.array_except(F.transform(doc_lines, lambda _, i: i), excluded)

    def duplicate_line_numbers(doc_lines: Column) -> Column:
        return F.filter(
            line_numbers_except(F.coalesce(retained_col, F.array()), doc_lines),
            lambda i: doc_lines[i].rlike(_WORD),
        )

    def rebuild_text(doc_lines: Column) -> Column:
        return F.concat_ws(
            "\n",
            F.transform(
                line_numbers_except(removed, doc_lines), lambda i: doc_lines[i]
            ),
        )

    lines = F.split("text", "\n")
    return (
        join_findings(
            docs, findings, retained_col, docs.select(document_key().alias("document"))
        )
        .withColumn(
            "removed_lines", F.coalesce(let(lines, duplicate_line_numbers), F.array())
        )
        .withColumn(
            "text",
            F.when(F.size(removed) == 0, F.col("text")).otherwise(
                let(lines, rebuild_text)
            ),
        )
        .drop(retained_col)
    )


def _extract_line_variants(docs: DataFrame) -> DataFrame:
    """Return each distinct normalised ``form`` with a ``node`` id, its ``length`` and its ``first`` occurrence."""
    lines = docs.select(document_key().alias("document"), "text").select(
        "document", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    form = F.concat_ws(" ", F.regexp_extract_all(F.lower("line"), F.lit(_WORDS), 0))
    # The generator blocks predicate pushdown, so the form is not recomputed for the filter.
    forms = lines.select(
        "document", "number", F.explode_outer(F.array(form)).alias("form")
    ).filter("form <> ''")
    variants = forms.groupBy("form").agg(
        F.min(F.struct("document", "number")).alias("first")
    )
    return variants.withColumns(
        {"node": F.monotonically_increasing_id(), "length": F.length("form")}
    )


def _first_line_per_group(docs: DataFrame, min_similarity: float) -> DataFrame:
    """Return the ``document`` and ``number`` of each line to keep, without verifying every pair in a group.

    Each variant is first compared with the leader (smallest node id) of each of its buckets, which clusters nearly all
    near-duplicates. A second pass compares variants that share a bucket but are still in different clusters.
    """
    with briefly_stored(_extract_line_variants(docs)) as variants:
        leader_pairs, followers = _pair_with_bucket_leaders(
            find_shared_buckets(variants), min_similarity
        )
        forms = _select_candidate_forms(variants, leader_pairs, followers)
        first_lines = stored(variants.select("node", "first"))
        short_variants = stored(
            variants.filter(F.col("length") <= SHORT_LINE_CHARS).drop("first")
        )
    clusters = connected_components(
        _links_to_leaders(leader_pairs, forms, min_similarity)
    )

    def with_cluster(df: DataFrame) -> DataFrame:
        return with_root(df, clusters, "node", "cluster")

    links = _find_cross_cluster_links(
        with_cluster(followers.drop("in_crowd")), forms, min_similarity
    )
    groups = connected_components(
        links.union(
            _find_short_line_links(stored(with_cluster(short_variants)), min_similarity)
        ).distinct()
    )
    grouped = with_root(with_cluster(first_lines), groups, "cluster", "group")
    return grouped.groupBy("group").agg(F.min("first").alias("first")).select("first.*")


def _pair_with_bucket_leaders(
    members: DataFrame, min_similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Return pairs of a follower (``node``) and its bucket leader (``other``), and the followers that share a bucket.

    ``count`` is the number of buckets that produced a pair. ``in_crowd`` flags buckets that may exceed the pair limit.
    """
    leaders = members.groupBy("bucket").agg(
        F.min("node"), F.min_by("length", "node"), F.count("*") - 1
    )
    joined = lookup_join(
        members,
        leaders.toDF("bucket", "other", "other_length", "led"),
        "bucket",
        "inner",
    )
    followers = stored(joined.filter(F.col("node") != F.col("other")))
    follower_count = F.col("led")
    in_large_bucket = (
        follower_count / 2 * (follower_count - 1) > MAX_BUCKET_PAIRS
    ).alias("in_crowd")
    pairs = stored(
        followers.filter(_passes_length_filter(min_similarity))
        .groupBy("node", "other")
        .count()
    )
    return pairs, followers.filter(follower_count > 1).select(
        *members.columns, in_large_bucket
    )


def _select_candidate_forms(
    variants: DataFrame, leader_pairs: DataFrame, followers: DataFrame
) -> DataFrame:
    """Return each candidate ``variant`` and its ``words``, with role flags so each step shuffles only what it needs."""
    nodes_by_role = {
        "is_led": leader_pairs.select("node"),
        "leads": leader_pairs.select("other"),
        "is_rival": followers.select("node"),
        "in_crowd": followers.filter("in_crowd").select("node"),
    }
    tagged = union_all(
        nodes.toDF("variant").withColumn("role", F.lit(role))
        for role, nodes in nodes_by_role.items()
    )
    roles = tagged.groupBy("variant").agg(
        *(F.bool_or(F.col("role") == role).alias(role) for role in nodes_by_role)
    )
    return stored(
        variants.select("node", "form").toDF("variant", "words").join(roles, "variant")
    )


def _alias_forms(forms: DataFrame, node_col: str, form_col: str) -> DataFrame:
    return forms.select("variant", "words").toDF(node_col, form_col)


def _with_forms(
    pairs: DataFrame, forms: DataFrame, other_forms: DataFrame
) -> DataFrame:
    """Add the ``form`` of each pair's ``node`` and the ``other_form`` of its ``other``."""
    pairs_with_form = lookup_join(pairs, _alias_forms(forms, "node", "form"), "node")
    return lookup_join(
        pairs_with_form,
        _alias_forms(other_forms, "other", "other_form"),
        "other",
        origin=pairs,
    )


def _links_to_leaders(
    pairs: DataFrame, forms: DataFrame, min_similarity: float
) -> DataFrame:
    """Return a subset of the similar ``pairs`` that yields the same connected components as the full set.

    A variant with many near-duplicates has dozens of leaders among them. It is compared with its most likely leader
    first, and then only with leaders that were not linked to the same root.
    """
    bucket_count = F.col("count")

    def verify_pairs(candidates: DataFrame) -> DataFrame:
        pairs_with_forms = _with_forms(
            candidates, forms.filter("is_led"), forms.filter("leads")
        )
        prefiltered = _filter_without_pushdown(
            pairs_with_forms,
            (bucket_count >= _LIKELY_DUPLICATE_BUCKETS)
            | _may_be_similar(min_similarity),
        )
        return _filter_similar_pairs(prefiltered, min_similarity).select(
            "node", "other"
        )

    # Cap the count so that all likely leaders tie and a line's duplicates pick the same, smallest id.
    sort_key = F.struct(
        -F.least(bucket_count, F.lit(_LIKELY_DUPLICATE_BUCKETS)), "other", "count"
    )
    best_leaders = pairs.groupBy("node").agg(F.min(sort_key).alias("best"))
    best_pairs = stored(best_leaders.select("node", "best.other", "best.count"))
    initial_links = stored(verify_pairs(best_pairs).toDF("node", "root"))
    remaining_pairs = stored(
        with_root(pairs, initial_links, "node", "root").join(
            best_pairs, ["node", "other"], "left_anti"
        )
    )
    unlinked_pairs = with_root(
        remaining_pairs, initial_links, "other", "other_root"
    ).filter("root <> other_root")
    return initial_links.union(
        verify_pairs(stored(unlinked_pairs.select(*pairs.columns)))
    )


def _find_cross_cluster_links(
    members: DataFrame, forms: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the (``cluster``, ``other_cluster``) pairs linked by two similar ``members`` of the same bucket."""
    multi_cluster = _filter_multi_cluster_buckets(members)
    is_small = F.col("pairs") <= MAX_BUCKET_PAIRS
    small_bucket_pairs = stored(
        _cross_cluster_pairs(multi_cluster.filter(is_small), min_similarity).distinct()
    )
    pair_dfs = [
        _with_forms(
            small_bucket_pairs, forms.filter("is_rival"), forms.filter("is_rival")
        )
    ]
    if not (large_buckets := multi_cluster.filter(~is_small)).isEmpty():
        pair_dfs.append(
            _large_bucket_pairs(large_buckets, forms.filter("in_crowd"), min_similarity)
        )
    pairs = union_all(
        df.select("form", "other_form", "cluster", "other_cluster") for df in pair_dfs
    )
    return _filter_similar_pairs(
        _filter_without_pushdown(pairs, _may_be_similar(min_similarity)), min_similarity
    ).select("cluster", "other_cluster")


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-cluster buckets, adding the ``largest`` cluster and the count of cross-cluster ``pairs``."""
    with briefly_stored(members) as stored_members:
        size = F.col("count").cast("double")
        cluster_sizes = stored_members.groupBy("bucket", "cluster").count()
        pair_count = (F.sum(size) ** 2 - F.sum(size**2)) / 2
        largest_cluster = F.max_by("cluster", size)
        bucket_stats = cluster_sizes.groupBy("bucket").agg(
            pair_count.alias("pairs"), largest_cluster.alias("largest")
        )
        return stored(
            lookup_join(
                stored_members,
                stored(bucket_stats.filter("pairs > 0")),
                "bucket",
                "inner",
            )
        )


def _large_bucket_pairs(
    members: DataFrame, forms: DataFrame, min_similarity: float
) -> DataFrame:
    """Return cross-cluster candidate pairs with their forms and clusters, each from its first shared bucket only.

    A bucket's largest cluster is on one side of the join only, so a large set of near-duplicates is not self-joined.
    Pairs are pruned if their character counts (computed once per variant) or the pigeonhole filter prove them
    dissimilar. This skips the edit distance computation for most lines that share only frequent words.
    """
    membership = F.struct(
        "bucket", (F.col("cluster") == F.col("largest")).alias("in_largest")
    )
    memberships = members.groupBy("node", "cluster", "length").agg(
        F.sort_array(F.collect_set(membership)).alias("places")
    )
    earlier_buckets = F.slice("places.bucket", 1, F.col("turn"))
    char_features = {
        "classes": character_classes(F.col("form")),
        "counts": character_counts(F.col("form")),
    }
    left = (
        stored(
            memberships.join(_alias_forms(forms, "node", "form"), "node").withColumns(
                char_features
            )
        )
        .select("*", F.posexplode("places").alias("turn", "place"))
        .select(
            "place.*",
            "cluster",
            "length",
            "form",
            *char_features,
            earlier_buckets.alias("earlier"),
        )
    )
    right = left.toDF("bucket", *(f"other_{name}" for name in left.columns[1:]))
    candidates = tiled_skew_join(
        left.filter("NOT in_largest"), right, ["bucket"], _TILE_LINES
    )
    is_cross_cluster = F.col("other_in_largest") | (
        F.col("cluster") > F.col("other_cluster")
    )
    max_edits = max_allowed_edits(F.greatest("length", "other_length"), min_similarity)
    passes_count_filter = (
        edit_distance_lower_bound(F.col("counts"), F.col("other_counts")) <= max_edits
    )
    passes_pigeonhole = ~fails_pigeonhole_filter(
        F.col("classes"), F.col("other_classes"), max_edits
    )
    is_first_shared = ~F.arrays_overlap("earlier", "other_earlier")
    return candidates.filter(
        is_cross_cluster
        & _passes_length_filter(min_similarity)
        & is_first_shared
        & passes_count_filter
        & passes_pigeonhole
    )


def _cross_cluster_pairs(members: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each ``node`` and ``other`` that share a bucket but not a cluster, never generating intra-cluster pairs."""
    members = members.select("bucket", "cluster", "node", "length")
    right = members.toDF("bucket", "other_cluster", "other", "other_length")
    join_keys = ["bucket", "other_cluster"]
    # A bucket has far more pairs than rows, so repartition before the join fans out.
    left = members.repartition(shuffle_partitions(members.sparkSession), "node")
    node_cluster_pairs = left.join(
        right.select(*join_keys).distinct(), "bucket"
    ).filter(F.col("cluster") > F.col("other_cluster"))
    pairs = node_cluster_pairs.join(right, join_keys).filter(
        _passes_length_filter(min_similarity)
    )
    return pairs.select("node", "other", "cluster", "other_cluster")


def _find_short_line_links(
    short_variants: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the (``cluster``, ``other_cluster``) pairs linked by two similar ``short_variants``.

    With k allowed edits, the longer variant is split into k + 1 segments. By the pigeonhole principle, some segment
    appears unchanged in the other variant, with no more edits on each side of it than there are segments on that side.
    """
    length, longer_length, segment, max_edits = map(
        F.col, ("length", "longer", "piece", "allowed")
    )
    start, end = (
        (i * longer_length / (max_edits + 1)).cast("int")
        for i in (segment, segment + 1)
    )

    def explode_segments(longer_lengths: Column) -> DataFrame:
        df = short_variants.withColumn("longer", longer_lengths).withColumn(
            "allowed", max_allowed_edits(longer_length, min_similarity)
        )
        return df.filter(longer_length - length <= max_edits).withColumn(
            "piece", F.explode(F.sequence(F.lit(0), max_edits))
        )

    def with_join_key(df: DataFrame, shift: Column) -> DataFrame:
        key = F.xxhash64(
            longer_length,
            segment,
            F.substring("form", start + F.col("shift") + 1, end - start),
        )
        return df.withColumn("shift", shift).select(key.alias("key"), "cluster", "form")

    length_diff = length - longer_length
    segments_after = max_edits - segment
    shifts = F.sequence(
        F.greatest(-segment, length_diff - segments_after),
        F.least(segment, length_diff + segments_after),
    )
    probes = with_join_key(
        explode_segments(F.explode(F.sequence(length, F.lit(SHORT_LINE_CHARS)))),
        F.explode(shifts),
    )
    segments = with_join_key(explode_segments(length), F.lit(0)).toDF(
        "key", "other_cluster", "other_form"
    )
    # Force a sort-merge join: Spark would use the pre-explode size estimate and broadcast far too much data.
    candidates = probes.join(segments.hint("merge"), "key").filter(
        F.col("cluster") != F.col("other_cluster")
    )
    return candidates.filter(_is_levenshtein_similar(min_similarity)).select(
        "cluster", "other_cluster"
    )


def _filter_similar_pairs(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Keep the ``pairs`` whose ``form`` and ``other_form`` meet ``min_similarity``."""
    is_similar = F.when(
        F.length("form") <= _DP_TABLE_CHARS, _is_levenshtein_similar(min_similarity)
    ).otherwise(is_edit_similar(F.col("form"), F.col("other_form"), min_similarity))
    return _filter_without_pushdown(pairs, is_similar)


def _filter_without_pushdown(pairs: DataFrame, predicate: Column) -> DataFrame:
    """Filter ``pairs`` by an expensive ``predicate``. A generator stops Spark from pushing it below cheaper filters."""
    return pairs.select(F.inline(F.array(F.struct("*")))).filter(predicate)


def _may_be_similar(min_similarity: float) -> Column:
    return may_be_similar(F.col("form"), F.col("other_form"), min_similarity)


def _is_levenshtein_similar(min_similarity: float) -> Column:
    max_edits = max_allowed_edits(
        F.greatest(F.length("form"), F.length("other_form")), min_similarity
    )
    return (
        F.call_function("levenshtein", F.col("form"), F.col("other_form"), max_edits)
        >= 0
    )


def _passes_length_filter(min_similarity: float) -> Column:
    length = F.col("length")
    other_length = F.col("other_length")
    return F.abs(length - other_length) <= max_allowed_edits(
        F.greatest(length, other_length), min_similarity
    )
