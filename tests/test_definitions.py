"""Test that each query with a SQL definition returns the same result as that definition."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from ipanchor import definitions
from ipanchor.registry import QUERIES
from tests.building import configured
from tests.comparing import assert_matches_definition

DEFINED_QUERIES = sorted(set(QUERIES) & definitions.names())
# The at-scale and empty-input tests always cover the full job, one clustering query and one stream.
SMOKE_QUERIES = (
    "locate_ips_all_countries",
    "ip_position_clusters",
    "stream_raw_sightings",
)
QUERY_PARAMS = [
    pytest.param(name, marks=() if name in SMOKE_QUERIES else pytest.mark.exhaustive)
    for name in sorted(QUERIES)
]


@contextmanager
def checks_in_background(request, spark, data_dir: str) -> Iterator[dict[str, Future]]:
    """Run the selected checks in a thread pool, since one small query leaves most cores idle."""

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        if name in DEFINED_QUERIES:
            assert_matches_definition(result_df, name, data_dir)
        else:
            result_df.collect()

    names = [
        i.callspec.params["name"] for i in request.session.items if i.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(check_query, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def test_catalogue_lists_all_queries():
    catalogue = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", catalogue, re.MULTILINE)) == sorted(
        QUERIES
    )


class TestAwkwardTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, awkward_dir):
        with checks_in_background(request, spark, awkward_dir) as futures:
            yield futures

    @pytest.mark.parametrize("name", DEFINED_QUERIES)
    def test_query_matches_definition(self, checks, name):
        checks[name].result()


class TestPlansForLargeData:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, awkward_dir):
        with configured(spark, at_scale=True):
            with checks_in_background(request, spark, awkward_dir) as futures:
                yield futures

    @pytest.mark.parametrize("name", QUERY_PARAMS)
    def test_query_runs_without_broadcast(self, checks, name):
        checks[name].result()


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, empty_dir):
        with checks_in_background(request, spark, empty_dir) as futures:
            yield futures

    @pytest.mark.parametrize("name", QUERY_PARAMS)
    def test_query_handles_empty_input(self, checks, name):
        checks[name].result()
