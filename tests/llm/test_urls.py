from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from staffloom.catalog import equivalent_sql
from staffloom.llm import queries, urls
from staffloom.llm.tasks import distribute_blocks
from staffloom.session import settings
from tests.llm.support import collect_in_id_order, write_corpus
from tests.support import LARGE_INPUT_CONF, get_final_plan, create_df

RULE_SCHEMA = "host string, path string, verdict string"

# Synthetic test URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    None: ("", "", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "://": ("", "", None, "allow"),
    "HTTP://WWW.Example.NET/en/a?b=/c#d": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://example.net?x=/en/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "a://É.example.com/de/ü\n://x.org/fr/": (
        "É.example.com",
        "/de/ü\n://x.org/fr/",
        "example.com/de/",
        "block",
    ),
    f"http://{'a.' * 50_000}org/fr/": (
        f"{'a.' * 50_000}org",
        "/fr/",
        "org/fr/",
        "allow",
    ),
}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tmp_path):
    verdicts_df = queries.url_verdicts(
        spark, write_corpus(tmp_path, pages=list(enumerate(CASES)))
    )
    assert collect_in_id_order(verdicts_df, "host", "path", "rule", "verdict") == list(
        CASES.values()
    )


def test_sample_verdicts_match_sql_without_shuffling_or_reading_html(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        assert sorted(verdicts_df.collect()) == sorted(
            conn.sql(equivalent_sql(queries.url_verdicts)).fetchall()
        )
    plan = get_final_plan(verdicts_df)
    assert "Exchange" not in plan
    assert "html" not in plan


def test_multi_file_index_matches_linear_scan(spark, tmp_path):
    rng = Random(1)

    def make_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "ü"], k=rng.randint(2, 5)))
        return host, ("/" + "".join(rng.choices("xé/", k=5)))[: rng.randint(0, 6)]

    def get_expected_verdict(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "review")
        )

    rules = [
        (*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    pages = [make_host_and_path() for _ in range(1000)]
    with settings(spark, {**LARGE_INPUT_CONF, "spark.sql.shuffle.partitions": "97"}):
        index = urls.write_rule_index(
            create_df(spark, RULE_SCHEMA, *rules),
            str(tmp_path / "index"),
            rules_per_file=50,
        )
    assert len(distribute_blocks(spark, index)) == 8
    pages_df = create_df(
        spark,
        "id int, url string",
        *((n, f"x://{host}{path}") for n, (host, path) in enumerate(pages)),
    )
    verdicts_df = urls.with_url_verdicts(pages_df, index, default="review")
    assert collect_in_id_order(verdicts_df, "rule", "verdict") == [
        get_expected_verdict(*page) for page in pages
    ]


def test_index_lookup_resolves_hash_collisions_by_comparing_keys():
    digests = np.array(
        [xxh64_intdigest(key, 42) for key in (b"a", b"a", b"a", b"b")], np.uint64
    ).view(np.int64)
    keys = [b"collides", b"a", b"collides too", b"not b"]
    block = pa.record_batch(
        {"digest": digests, "key": keys, "place": range(4)}
    ).sort_by("digest")
    assert urls.lookup_index_entries([block], [b"a", b"b", b"c"], "place") == {b"a": 1}


def test_empty_rule_index_yields_default_verdict(spark):
    index = urls.write_rule_index(create_df(spark, RULE_SCHEMA))
    verdicts_df = urls.with_url_verdicts(
        create_df(spark, "url string", ("http://a.net/",)), index
    )
    assert collect_in_id_order(verdicts_df, "rule", "verdict") == [(None, "allow")]


@pytest.mark.parametrize(
    "rule",
    [
        (None, "/", "block"),
        ("a/b", "/", "block"),
        ("a", "b", "block"),
        ("a", "/", None),
    ],
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="not valid"):
        urls.write_rule_index(create_df(spark, RULE_SCHEMA, rule))
