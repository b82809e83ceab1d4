"""Every job with an exact answer equals its reference SQL, run in DuckDB on the same tables."""

import pytest

from contrail.plans import (
    airline,
    airline_sql,
    quality,
)
from tests.oracle import assert_same, data_dir, duck

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    base = data_dir(request.param)
    return base, duck(base)


def test_answer_rows_match_reference_sql(spark, dataset):
    from contrail.sources.tables import Tables

    base, con = dataset
    assert_same(airline.answer_rows(Tables(spark, base)), con, airline_sql.ANSWER_REPORT_SQL)
