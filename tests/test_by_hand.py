"""Test the data quality and analytics queries against hand-computed results."""

import pyarrow as pa
import pytest

from shoplake.catalog import QUERIES
from tests.builders import write_snapshot
from tests.by_hand import ANALYTICS_CASES, QUALITY_CASES
from tests.compare import assert_same_rows
from tests.running import prefetch_job_results

CASES = QUALITY_CASES | ANALYTICS_CASES


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("by-hand")

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](
            spark.newSession(), write_snapshot(base_dir / name, **CASES[name].tables)
        ).toArrow()

    yield from prefetch_job_results(request, run_query)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(answers, name):
    assert_same_rows(answers[(name,)].result(), CASES[name].expected)
