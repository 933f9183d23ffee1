"""Each job against its reference SQL, on the sf0.01 tables and on the odd tables
(nulls, repeated rows, repeated keys)."""

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_over
from tests.reference_pairs import PAIRS


@pytest.fixture(scope="module")
def cons(sf_dir, odd_dir):
    return {"sf": duck_over(sf_dir), "odd": duck_over(odd_dir)}


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, sf_dir, odd_dir, cons, name, which):
    job, sql = PAIRS[name]
    folder = sf_dir if which == "sf" else odd_dir
    assert_same_rows(job(spark, folder), cons[which], sql)
