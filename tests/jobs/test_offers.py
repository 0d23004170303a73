"""Pay reports for hire requests, checked against hand-computed results."""

import re
from collections import Counter
from decimal import Decimal

import pytest

from staffloom.plans.payroll import hire_pay_comparison
from staffloom.session import settings
from tests.support import (
    LARGE_INPUT_CONF,
    collect_multiset,
    capture_write_plans,
    write_tables,
)

STAFF = [
    (1, "Clerk", 10),
    (1, "CLERK ", 0),
    (1, "clerk", 50),
    (1, "Clerk", 20),
    (1, "Clérk", 99),
    (1, "Clerk", None),
]
STAFF += [(None, "Clerk", 5), (2, None, 5)]
OFFERS = [
    (1, "clerk ", -1),
    (1, "Clerk", 50),
    (1, "Clerk", 51),
    (1, "Clerk", None),
    (None, "Clerk", 5),
    (2, None, 5),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    def make_rows(key_column: str, values: list[tuple]) -> list[dict]:
        return [
            {
                key_column: n,
                "dept_id": dept_id,
                "job_title": title,
                "salary": salary and Decimal(salary),
                "status": "Active",
            }
            for n, (dept_id, title, salary) in enumerate(values)
        ]

    tables = {
        "employees": make_rows("emp_id", STAFF),
        "hire_requests": make_rows("request_id", OFFERS),
    }
    return write_tables(tmp_path_factory.mktemp("offers"), **tables)


def test_offer_comparison_aggregates_peers_before_join(spark, folder, monkeypatch):
    plans = capture_write_plans(spark, monkeypatch)
    with settings(spark, LARGE_INPUT_CONF):
        comparisons = collect_multiset(hire_pay_comparison(spark, folder))
    clerk_stats = (4, 0, 50, 20.0)
    no_peer_stats = (0, None, None, None, None)
    assert comparisons == Counter(
        [
            (0, -1, *clerk_stats, "below"),
            (1, 50, *clerk_stats, "within"),
            (2, 51, *clerk_stats, "above"),
            (3, None, *clerk_stats, None),
            (4, 5, *no_peer_stats),
            (5, 5, *no_peer_stats),
        ]
    )
    assert re.findall("Join|partial_min", plans[0])[-2:] == ["Join", "partial_min"]


def test_report_can_return_multiple_rows_per_request_and_drop_unmatched(spark, folder):
    top_peers = hire_pay_comparison(
        spark, folder, report="best_paid_peers", keep_unmatched=False
    )
    assert top_peers.columns == [
        "request_id",
        "offered_salary",
        "peer_id",
        "peer_salary",
    ]
    assert collect_multiset(top_peers, "request_id", "peer_id") == Counter(
        (request_id, peer_id) for request_id in range(4) for peer_id in (2, 3, 0)
    )
