from collections import Counter
from random import Random

import pytest

from staffloom.operators import claims
from staffloom.session import settings
from staffloom.sources.scratch import stored
from tests.support import LARGE_INPUT_CONF, collect_multiset, create_df


def reference_losing_claimants(pairs: set[tuple[int, str]]) -> Counter:
    claimed_items, losers = set(), Counter()
    for claimant in sorted({claimant for claimant, _ in pairs}):
        items = {item for item_claimant, item in pairs if item_claimant == claimant}
        if items & claimed_items:
            losers[(claimant,)] = 1
        else:
            claimed_items |= items
    return losers


def collect_losing_claimants(spark, pairs: set[tuple[int, str]]) -> Counter:
    return collect_multiset(
        claims.find_losing_claimants(
            create_df(spark, "batch bigint, email string", *pairs), "batch", "email"
        )
    )


def make_claim_chain(length: int) -> set[tuple[int, str]]:
    return {
        (claimant, f"link {claimant + offset}")
        for claimant in range(length)
        for offset in (0, 1)
    }


def test_losing_claimant_does_not_block_later_claimants(spark):
    assert collect_losing_claimants(
        spark, {(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "b")}
    ) == Counter([(2,), (4,)])


@pytest.mark.parametrize("seed", [1, 2])
def test_sliced_conflict_resolution_matches_sequential_reference(
    spark, monkeypatch, seed
):
    monkeypatch.setattr(claims, "_CLAIMS_PER_SLICE", 40)
    rng = Random(seed)
    pairs = make_claim_chain(120) | {
        (rng.choice([60, rng.randrange(200)]), str(rng.randrange(90)))
        for _ in range(200)
    }
    with settings(spark, LARGE_INPUT_CONF):
        assert collect_losing_claimants(spark, pairs) == reference_losing_claimants(
            pairs
        )


def test_long_conflict_chain_resolves_in_few_passes(spark, monkeypatch):
    writes = []
    monkeypatch.setattr(claims, "stored", lambda df: writes.append(df) or stored(df))
    assert collect_losing_claimants(spark, make_claim_chain(2000)) == Counter(
        (claimant,) for claimant in range(1, 2000, 2)
    )
    assert len(writes) < 15
