"""Every report with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from tests.catalogue import pairs
from tests.compare import assert_same, duck

PAIRS = pairs()


@pytest.fixture(scope="module")
def cons(small, odd):
    return {"small": (small, duck(small)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_matches_reference(spark, cons, tables, name, fn, sql):
    base, con = cons[tables]
    assert_same(fn(spark, base), con, sql)


def test_catalogue_is_large():
    assert len(PAIRS) >= 100
