"""Every job with reference SQL returns exactly the reference rows."""

import pytest

from finplan.plans import jobs
from finplan.plans.reference_sql import reference_sql, reference_sql_names
from tests.compare import assert_same, duck

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_tiny(spark, tiny, name):
    assert_same(getattr(jobs, name)(spark, tiny), duck(tiny), reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), reference_sql(name))
