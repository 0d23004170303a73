"""Match URLs against allowlists and blocklists of any size, stored as a memory-mapped array of sorted digests.

Spark hashes each rule with XXH64 and writes the sorted digests alongside the full strings, one file per digest
range. Executors memory-map the files. A task looks up all keys for a slice of URLs with one vectorized binary
search per file, and compares each hit with the stored string to rule out hash collisions. Pages are never shuffled.
"""

from collections.abc import Sequence
from functools import partial
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from staffloom.llm.arrays import concat_ranges
from staffloom.llm.tasks import (
    distribute_blocks,
    mapped_block,
    with_computed_columns,
    write_blocks,
)
from staffloom.sources.scratch import scratch_folder

RULES_PER_FILE = 500_000
MAX_HOST_BYTES = 253

_SEED = 42
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def write_rule_index(
    rules: DataFrame, folder: str | None = None, rules_per_file: int = RULES_PER_FILE
) -> str:
    """Index ``rules`` (``host``, ``path``, ``verdict``) in a new ``folder`` (scratch by default) and return its path.

    A verdict is ``allow`` or ``block``; if a rule has both, ``block`` takes precedence. A path must start with ``/``,
    or be null or empty to match every URL of the host. An invalid verdict, path or host raises ``ValueError``.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        F.col("verdict").isin("allow", "block")
        & F.octet_length(host).between(1, MAX_HOST_BYTES)
        & ~host.contains("/")
        & ((path == "") | path.startswith("/"))
    )
    total_count, valid_count = rules.agg(F.count("*"), F.count_if(is_valid)).first()
    if valid_count < total_count:
        invalid_rule = rules.filter(~is_valid.eqNullSafe(True)).first()
        raise ValueError(
            f"{total_count - valid_count} URL rules are not valid, such as {invalid_rule}"
        )
    # Each host entry stores the path lengths of its rules, so a lookup only probes prefixes of those lengths.
    entries = rules.select(
        F.concat(host, path).alias("key"), "verdict", F.lit(None).alias("length")
    ).union(rules.select(host, F.lit(None), F.octet_length(path)))
    merged = entries.groupBy(F.col("key").cast("binary").alias("key")).agg(
        F.max("verdict").alias("verdict"), F.collect_set("length").alias("path_lengths")
    )
    range_bits = max(1, ceil(log2(max(total_count, 1) / rules_per_file)))
    folder = folder or scratch_folder(rules.sparkSession, "url-rules", lasting=True)
    digests = merged.withColumn("digest", F.xxhash64("key"))
    write_blocks(
        digests,
        F.shiftright("digest", 64 - range_bits),
        lambda table: table.sort_by("digest"),
        folder,
    )
    return folder


def with_url_verdicts(
    pages: DataFrame, index_folder: str, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``, computed independently for each row from its ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule matches its host and
    all subdomains when its path is a prefix of the URL's path. The longest matching rule wins, with ties broken by the
    longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.
    """
    block_names = distribute_blocks(pages.sparkSession, index_folder)
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})
    address = F.concat("host", "path").cast("binary")
    classified = with_computed_columns(
        parsed,
        address,
        "rule string, verdict string",
        partial(_find_best_rules, block_names),
    )
    return classified.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def lookup_index_entries(
    blocks: Sequence[pa.RecordBatch], keys: Sequence[bytes], column: str
) -> dict[bytes, object]:
    """Map each of ``keys`` to its stored ``column`` value, omitting keys that are not in the index."""
    digests = np.array(
        [xxh64_intdigest(key, _SEED) for key in keys], dtype=np.uint64
    ).view(np.int64)
    order = np.argsort(digests)
    digests = digests[order]
    sorted_keys = pa.array(keys, pa.large_binary()).take(order)
    values_by_key = {}
    for block in blocks:
        block_digests = block.column("digest").to_numpy()
        in_range = np.arange(
            np.searchsorted(digests, block_digests[0]),
            np.searchsorted(digests, block_digests[-1], side="right"),
        )
        hit_starts = np.searchsorted(block_digests, digests[in_range])
        hit_counts = (
            np.searchsorted(block_digests, digests[in_range], side="right") - hit_starts
        )
        candidates = block.take(concat_ranges(hit_starts, hit_counts))
        matches = candidates.filter(
            pc.equal(
                candidates.column("key"),
                sorted_keys.take(np.repeat(in_range, hit_counts)),
            )
        )
        values_by_key.update(
            zip(matches.column("key").to_pylist(), matches.column(column).to_pylist())
        )
    return values_by_key


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _find_best_rules(block_names: Sequence[str], addresses: pa.Array) -> list[tuple]:
    """Return each address's longest matching rule and verdict, looking up its domains and then their path prefixes."""
    blocks = [mapped_block(name) for name in block_names]
    address_parts = [address.partition(b"/") for address in addresses.to_pylist()]
    domains_by_host = {
        host: _domain_suffixes(host) for host in {host for host, _, _ in address_parts}
    }
    path_lengths = lookup_index_entries(
        blocks,
        list({domain for domains in domains_by_host.values() for domain in domains}),
        "path_lengths",
    )
    candidate_keys = [
        [
            domain + (slash + path)[:length]
            for domain in domains_by_host[host]
            for length in path_lengths.get(domain, ())
        ]
        for host, slash, path in address_parts
    ]
    verdicts = lookup_index_entries(
        blocks, list({key for keys in candidate_keys for key in keys}), "verdict"
    )
    best_rules = (
        max(
            filter(verdicts.get, keys),
            key=lambda rule: len(rule.decode()),
            default=None,
        )
        for keys in candidate_keys
    )
    return [(rule, verdicts.get(rule)) for rule in best_rules]


def _domain_suffixes(host: bytes) -> list[bytes]:
    """Return the host and its parent domains, longest first, skipping any too long to have a rule."""
    labels = host[-MAX_HOST_BYTES - 1 :].split(b".")
    return [
        b".".join(labels[start:])
        for start in range(len(host) > MAX_HOST_BYTES, len(labels))
    ]
