from collections import Counter
from itertools import combinations
from random import Random

import pytest

from staffloom.operators import key_discovery
from staffloom.operators.key_discovery import find_minimal_keys
from tests.support import create_df


def collect_minimal_keys(table) -> Counter:
    return Counter(
        (tuple(columns), *rest) for columns, *rest in find_minimal_keys(table).collect()
    )


def brute_force_minimal_keys(columns: str, rows: list[tuple]) -> Counter:
    distinct_rows, keys = set(rows), []
    for indices in (
        indices
        for size in range(len(columns))
        for indices in combinations(range(len(columns)), size + 1)
    ):
        values = {tuple(row[i] for i in indices) for row in distinct_rows}
        if len(values) == len(distinct_rows) and not any(
            set(key) < {columns[i] for i in indices} for key, *_ in keys
        ):
            keys.append(
                (
                    tuple(columns[i] for i in indices),
                    any(None in value for value in values),
                    len(distinct_rows),
                )
            )
    return Counter(keys)


@pytest.mark.parametrize(("head_rows", "per_pass"), [(10_000, 64), (0, 64), (20, 6)])
def test_minimal_keys_match_brute_force(spark, monkeypatch, head_rows, per_pass):
    rng = Random(head_rows)
    columns = "abcdefg"
    passes = []
    run_pass = key_discovery._differences_of_clashes
    rows = [
        tuple(
            rng.randrange(n) or (None if n < 9 else 0)
            for n in (1, 3, 8, 20, 60, 90, 400)
        )
        for _ in range(70)
    ]
    monkeypatch.setattr(key_discovery, "HEAD_ROWS", head_rows)
    monkeypatch.setattr(key_discovery, "CANDIDATES_PER_PASS", per_pass)
    monkeypatch.setattr(
        key_discovery,
        "_differences_of_clashes",
        lambda *args: passes.append(args[1]) or run_pass(*args),
    )
    expected = brute_force_minimal_keys(columns, rows)
    assert (
        collect_minimal_keys(
            create_df(
                spark, ", ".join(f"{name} int" for name in columns), *rows, *rows[:9]
            )
        )
        == expected
    )
    assert len(expected) > 3
    assert per_pass < 64 or len(passes) <= max(len(key) for key, *_ in expected) + 1


def test_compares_text_like_unique_constraint_and_finds_all_column_key(spark):
    df = create_df(
        spark,
        "name string, n int",
        ("Ann", 1),
        ("ANN ", 1),
        ("Ann", None),
        ("Ánn", 1),
        ("Ánn", None),
    )
    assert collect_minimal_keys(df) == {(("n", "name"), True, 4): 1}


@pytest.mark.parametrize("rows", [[], [(1, None)] * 2])
def test_every_column_is_a_key_with_fewer_than_two_distinct_rows(spark, rows):
    assert collect_minimal_keys(
        create_df(spark, "a int, b int", *rows)
    ) == brute_force_minimal_keys("ab", rows)
