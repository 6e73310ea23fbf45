"""Every query with reference SQL returns exactly what the SQL states, on the
regular tables and on the odd copy (NULLs, repeated rows, repeated keys)."""

import os

import pytest

from churnkit import queries
from churnkit.reference import available, reference_sql
from tests.oracle import assert_same, duck

NAMES = available()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, tables_dir, con, name):
    df = getattr(queries, name)(spark, tables_dir)
    assert_same(df, con, reference_sql(name))
