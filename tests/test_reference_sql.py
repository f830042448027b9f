"""Every query with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import os

import pytest

from leavewise.plans import queries as Q
from leavewise.plans.sql import names, reference_sql
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("name", names())
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(Q, name)(spark, sf001)
    assert_same_rows(df, reference_sql(name), sf001)


@pytest.mark.parametrize("name", names())
def test_query_matches_reference_sql_on_dirty_tables(spark, data_root, name):
    """The same on a copy of the tables with extra nulls, repeated rows and
    repeated keys."""
    d = os.path.join(data_root, "odd")
    if not os.path.isdir(d):
        pytest.skip("no dirty copy of the tables")
    assert_same_rows(getattr(Q, name)(spark, d), reference_sql(name), d)
