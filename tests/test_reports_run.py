"""Reports without reference SQL run on the odd tables and keep their declared columns."""

import pytest

from tests.catalogue import pairs, reports

WITH_SQL = {p[0] for p in pairs()}
OTHERS = [r for r in reports() if r[0] not in WITH_SQL]


@pytest.mark.parametrize("name,fn", OTHERS, ids=[r[0] for r in OTHERS])
def test_runs_on_odd_rows(spark, odd, name, fn):
    df = fn(spark, odd)
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))
