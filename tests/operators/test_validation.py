from collections import Counter

import pytest

from staffloom.operators.rules import (
    Check,
    ForeignKey,
    NotExistsIn,
    RulesBroken,
    Unique,
    max_lengths,
    one_of,
    primary_key,
    required,
    exclude_rules,
)
from staffloom.operators.validation import (
    require_valid,
    build_scorecard,
    find_violations,
    with_broken_rules,
)
from staffloom.session import settings
from tests.support import collect_multiset, get_final_plan, create_df


@pytest.fixture
def tables(spark):
    return {
        "things": create_df(
            spark,
            "id int, code string, shelf int, slot int",
            (1, "Ab", 1, 1),
            (2, "aB  ", 1, 2),
            (3, None, 1, None),
            (4, None, None, 9),
            (5, "it's", 1, 1),
        ),
        "places": create_df(
            spark, "shelf int, place int, code string", (1, 1, "AB"), (2, 2, "ab")
        ),
    }.get


@pytest.mark.parametrize(
    ("rules", "offenders"),
    [
        ([Check("r", "slot < 2")], {2, 4}),
        ([one_of("r", "code", "IT'S ")], {1, 2}),
        ([required("r", "shelf", "slot")], {3, 4}),
        ([max_lengths("r", {"code": 2})], {5}),
        ([Unique("r", ["code"])], {1, 2, 3, 4}),
        ([Unique("r", ["code"], where="code IS NOT NULL")], {1, 2}),
        ([Unique("r", ["code"], where="slot > 1")], set()),
        ([Unique("r", ["code"], spare="lowest")], {2, 4}),
        ([Unique("r", ["code"], spare="highest")], {1, 3}),
        (primary_key("r", "shelf", "slot"), {1, 3, 4, 5}),
        ([ForeignKey("r", "places", {"shelf": "shelf", "slot": "place"})], {2}),
        ([ForeignKey("r", "things", {"slot": "id"})], {4}),
        ([NotExistsIn("r", "places", {"code": "code"})], {1, 2}),
        ([], set()),
    ],
    ids=str,
)
def test_each_rule_type_flags_violating_rows(tables, rules, offenders):
    validated_df = with_broken_rules(tables("things"), rules, ["id"], tables)
    assert collect_multiset(validated_df, "id", "broken_rules") == Counter(
        (key, "r" if key in offenders else "") for key in range(1, 6)
    )


def test_row_is_listed_per_rule_but_counted_once_per_rule_type(tables):
    rules = {"things": [Check("b", "slot < 9"), Check("a", "id < 4")]}
    keys = {"things": ["id"]}
    assert collect_multiset(
        find_violations(tables, rules, keys), "rule_name", "row_key"
    ) == Counter([("a", "4"), ("b", "4"), ("a", "5")])
    assert collect_multiset(build_scorecard(tables, rules, keys)) == Counter(
        [("things", "check", 2, 5, 2, False)]
    )
    assert ("a,b",) in collect_multiset(
        with_broken_rules(tables("things"), rules["things"], ["id"], tables),
        "broken_rules",
    )


def test_validation_error_lists_violated_rules(tables):
    rules = [Check("positive", "id > 0"), Check("small", "id < 4")]
    require_valid(tables("things"), exclude_rules(rules, ["small"]), ["id"], tables)
    with pytest.raises(RulesBroken, match=r"^small \(2 rows\)$"):
        require_valid(tables("things"), rules, ["id"], tables)
    with pytest.raises(ValueError, match="smal"):
        exclude_rules(rules, ["smal"])


def test_validates_small_batch_without_shuffling_large_table(spark):
    batch_df = create_df(spark, "id bigint, owner bigint", (1, 5), (2, 5), (3, -1))
    rules = [ForeignKey("fk", "owners", {"owner": "id"})]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        validated_df = with_broken_rules(
            batch_df, rules, ["id"], lambda _: spark.range(100_000)
        )
        assert "Exchange hashpartitioning" not in get_final_plan(validated_df)
    assert collect_multiset(validated_df, "id", "broken_rules") == Counter(
        [(1, ""), (2, ""), (3, "fk")]
    )
