"""Check that every query, job and stream with reference SQL returns exactly the same result as that SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future
from typing import NamedTuple

import pytest

from crossfoot.catalog import get_reference_sql, discover_entrypoints
from tests.checking import (
    LARGE_INPUT_SETTINGS,
    assert_results_equal,
    run_sql,
    settings,
    side_by_side,
)

QUERIES_WITH_SQL = {
    name: entrypoint
    for name, entrypoint in discover_entrypoints().items()
    if get_reference_sql(entrypoint)
}


class Scenario(NamedTuple):
    folder_fixture: str
    session_settings: dict[str, str]
    every_result_has_rows: bool


SCENARIOS = {
    "sample": Scenario("sample_dir", {}, True),
    "odd_rows_on_the_plans_of_a_large_input": Scenario(
        "odd_dir", LARGE_INPUT_SETTINGS, True
    ),
    "extreme_values": Scenario("extreme_dir", {}, False),
    "nothing_but_nulls": Scenario("blank_dir", {}, False),
    "no_rows": Scenario("empty_dir", {}, False),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def trial(request) -> Scenario:
    return SCENARIOS[request.param]


@pytest.fixture(scope="module")
def results(spark, request, trial) -> Iterator[dict[str, Future]]:
    data_dir = request.getfixturevalue(trial.folder_fixture)
    with (
        settings(spark, trial.session_settings),
        side_by_side(
            request,
            lambda name: QUERIES_WITH_SQL[name](spark, data_dir).toArrow(),
            test_matches_its_plain_sql,
        ) as futures,
    ):
        yield futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_its_plain_sql(request, trial, results, name):
    expected = run_sql(
        request.getfixturevalue(trial.folder_fixture),
        get_reference_sql(QUERIES_WITH_SQL[name]),
    )
    assert expected.num_rows > 0 or not trial.every_result_has_rows
    assert_results_equal(results[name].result(), expected)
