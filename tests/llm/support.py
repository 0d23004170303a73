"""Helpers for building small test corpora. All text in these tests is synthetic."""

from collections.abc import Iterable, Sequence
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

VOCABULARY = [
    "".join(parts)
    for parts in product("bdfgklmnprst", "aeiou", "lmnrs", ["a", "o", "en", "ik", ""])
]

# Synthetic texts covering null, whitespace, Unicode, repetition and punctuation edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "ÉCOLE école İstanbul ſ K ß",
    "汉字 没有 空格。😀😀 e\u0301 \u00a0no\u2003break\u0085 \x00nul\x1f",
    "same\nsame\n\n\nsame \nsame\r\n \n ",
    "a a a a a a a a a a a a a a a a",
    "it's 12,345.67 <b>#1</b> & 50% | $2 *",
]

_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string"},
}


def make_random_text(seed: int, num_words: int) -> str:
    """Return a single line of ``num_words`` random words."""
    return " ".join(Random(seed).choices(VOCABULARY, k=num_words))


def replace_random_words(text: str, seed: int, num_edits: int = 1) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words, rng = text.split(" "), Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


def make_templated_lines(count: int) -> tuple[list[str], list[str]]:
    """Return dissimilar lines with a common prefix, and a deliberately corrupted near-duplicate of each.

    Each copy drops every sixth character after the prefix, so its suffix shares almost no shingles with the original.
    """
    prefix = make_random_text(-1, 16)
    suffixes = [
        make_random_text(seed + 2, 16).replace(" ", "") for seed in range(count)
    ]
    corrupted = [
        "".join(char for index, char in enumerate(suffix) if index % 6 != 3)
        for suffix in suffixes
    ]
    return [f"{prefix} {suffix}" for suffix in suffixes], [
        f"{prefix} {suffix}" for suffix in corrupted
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id bigint, text string", *enumerate(texts))


def collect_in_id_order(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, ordered by the first column of ``df``."""
    rows = df.orderBy(df.columns[0]).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def write_corpus(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the corpus tables as Parquet. Omitted tables are empty, and missing trailing values are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns.items())),
            folder / f"{table}.parquet",
        )
    return str(folder)


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
