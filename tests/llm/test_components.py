"""Test connected components against a union-find reference implementation."""

import random

import pytest

from siteyield.llm import components
from siteyield.llm.work_tables import WorkTables
from siteyield.session import create_small_df
from tests.comparing import assert_rows
from tests.llm.corpus import find_connected_components


@pytest.mark.parametrize("links_per_task", [1_000_000, 400])
def test_handles_chains_hubs_cycles_and_self_loops_in_one_or_many_partitions(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(0)
    nodes = [rng.randrange(-(2**63), 2**63) for _ in range(900)]
    edges = [
        *zip(nodes[:60], nodes[1:60]),
        *((nodes[60], spoke) for spoke in nodes[60:400]),
    ]
    edges += [tuple(rng.choices(nodes[400:], k=2)) for _ in range(240)] + edges[:50]
    expected = [
        pair
        for pair in find_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    ]
    with WorkTables(spark) as work_tables:
        actual = components.connected_components(
            work_tables, create_small_df(spark, edges, "a long, b long")
        )
        assert_rows(actual, expected)
