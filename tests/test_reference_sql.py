"""Every query with a reference statement equals it on the landed tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tickerflow.plans import jobs
from tickerflow.plans.reference_sql import reference_sql

STATEMENTS = reference_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_query_matches_reference(spark, request, name, which):
    base_dir = request.getfixturevalue(which)
    result = getattr(jobs, name)(spark, base_dir)
    assert_same_rows(result, STATEMENTS[name], base_dir)
