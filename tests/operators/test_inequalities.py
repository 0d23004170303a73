import operator
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from staffloom.operators.inequalities import Inequality, with_partner_counts
from staffloom.session import settings
from tests.support import LARGE_INPUT_CONF, collect_multiset, get_final_plan, create_df

COMPARISON_OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def make_points(count: int) -> list[tuple]:
    """Generate nullable (int, string) pairs, with each column skewed toward one value."""
    rng = Random(count)
    numbers = (
        rng.choice([None, 50, 50, 50, *rng.sample(range(100), 5)]) for _ in range(count)
    )
    return [
        (x, rng.choice([None, "5", "5", "5", *map(str, rng.sample(range(900), 5))]))
        for x in numbers
    ]


@pytest.mark.parametrize(
    ("x_op", "y_op", "session"),
    [
        (">", ">", {}),
        ("<", ">=", LARGE_INPUT_CONF),
        (">=", "<", LARGE_INPUT_CONF),
        ("<=", "<=", {}),
    ],
)
def test_partner_counts_match_brute_force(spark, x_op, y_op, session):
    rows = make_points(500)
    partners = make_points(700)

    def count_matches(x, y) -> int:
        return sum(
            None not in (x, y, a, b)
            and COMPARISON_OPERATORS[x_op](a, x)
            and COMPARISON_OPERATORS[y_op](b, y)
            for a, b in partners
        )

    dfs = (create_df(spark, "x int, y string", *points) for points in (rows, partners))
    with settings(spark, session):
        counts_df = with_partner_counts(
            *dfs, Inequality("x", x_op), Inequality("y", y_op), "partners"
        )
        assert not any(
            node in get_final_plan(counts_df)
            for node in ("NestedLoop", "Cartesian", "SinglePartition")
        )
    assert collect_multiset(counts_df) == Counter(
        (x, y, count_matches(x, y)) for x, y in rows
    )


def test_counts_five_billion_pairs_without_materializing_them(spark):
    points_df = spark.range(100_000).withColumn("y", -F.col("id"))
    with settings(spark, LARGE_INPUT_CONF):
        counts_df = with_partner_counts(
            points_df,
            points_df,
            Inequality("id", "<"),
            Inequality("y", ">"),
            "partners",
        )
        assert counts_df.filter("partners = id").count() == 100_000


def test_rejects_unknown_comparison_operator(spark):
    with pytest.raises(ValueError, match="<>"):
        with_partner_counts(
            spark.range(1),
            spark.range(1),
            Inequality("id", "<>"),
            Inequality("id", "<"),
            "partners",
        )
