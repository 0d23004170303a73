"""Operator and stage edge cases: nulls, empty or very long text, duplicate rows, empty input and column name collisions."""

import re

import pytest
from pyspark.sql import DataFrame
from staffloom.llm import decontamination, toxicity, urls
from staffloom.llm.tasks import BoundedCache
from staffloom.llm.wordpiece import with_token_counts
from tests.llm.support import write_corpus
from tests.support import create_df

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def table(docs_df: DataFrame, schema: str, *rows: tuple) -> DataFrame:
    return create_df(docs_df.sparkSession, schema, *rows)


def score_toxicity(docs_df: DataFrame) -> DataFrame:
    labels_df = table(
        docs_df,
        "doc_id bigint, toxic int",
        (0, 1),
        (3, 0),
        (50, 1),
        (None, 1),
        (4, None),
    )
    return toxicity.with_toxicity(
        docs_df, toxicity.fit_toxicity_model(docs_df, labels_df)
    )


def classify_urls(docs_df: DataFrame) -> DataFrame:
    rules_df = table(
        docs_df, "host string, path string, verdict string", ("net", None, "block")
    )
    return urls.with_url_verdicts(docs_df, urls.write_rule_index(rules_df))


def find_contamination(docs_df: DataFrame) -> DataFrame:
    return decontamination.with_contamination(
        docs_df, table(docs_df, "item_id int, text string", (1, "one"), (None, None))
    )


INTERNAL_COLUMN_NAMES = "document finding fingerprint leader lossless row rest count url _working_0 _WORKING_1 _piece a.b"


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), benchmark=[(1, "two words"), (None, None)]
    )


def quote_identifiers(names) -> list[str]:
    return [f"`{name}`" for name in names]


def test_bounded_cache_evicts_before_exceeding_max_bytes():
    cache = BoundedCache(str.upper, max_bytes=2000)
    assert [cache[f"word {n}"] for n in range(500)] == [f"WORD {n}" for n in range(500)]
    assert len(cache) < 15
