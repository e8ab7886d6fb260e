"""Every job that has a SQL statement, run on the small tables with nulls,
repeated rows and repeated keys, must agree with that statement."""

import os

import pytest

from aurochs.plans import arrays, flights, graph, prices, sketches, streams, text, weblogs
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_root

MODULES = [arrays, flights, graph, prices, sketches, streams, text, weblogs]


def _pairs():
    for mod in MODULES:
        for name in dir(mod):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            fn = getattr(mod, name)
            if callable(fn) and isinstance(sql, str) and not name.startswith("_"):
                yield pytest.param(fn, sql, id=name)


@pytest.mark.parametrize("job,sql", list(_pairs()))
def test_odd_tables_agree(spark, job, sql):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same_rows(job(spark, odd).collect(), duck_rows(sql, odd))
