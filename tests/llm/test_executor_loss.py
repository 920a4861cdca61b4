"""Test that operators that shuffle return the same result when shuffle output is lost mid-job."""

from __future__ import annotations

import pytest

from ipanchor.llm import queries
from tests.comparing import assert_same_rows
from tests.test_resilience import losing_shuffle_output, count_retried_stages


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    "query",
    [
        queries.suffix_array_dedup,
        queries.substring_dedup,
        queries.simhash_groups,
        queries.line_dedup,
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, as_at_scale, large_dir, query
):
    expected = query(spark, large_dir).collect()
    spark.sparkContext.setJobGroup(query.__name__, "under repeated losses")
    for _ in range(10):
        with losing_shuffle_output(spark):
            assert_same_rows(query(spark, large_dir), expected)
        if count_retried_stages(spark, query.__name__):
            return
    pytest.fail("no loss hit a running job")
