"""Every job that has reference SQL returns the same rows as it, on sf0.01 and on the dirty odd tables."""

import pytest

from compare import assert_same, duck
from conftest import data_dir
from slatally import jobs
from slatally.plans.reference_sql import ALL
from slatally.streaming import jobs as streams

SCALES = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def cons():
    return {s: duck(data_dir(s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ALL))
def test_matches_reference_sql(spark, cons, name, scale):
    df = getattr(jobs, name, None) or getattr(streams, name)
    df = df(spark, data_dir(scale))
    assert_same(df, cons[scale], ALL[name])
