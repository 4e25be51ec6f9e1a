"""Every job with a DuckDB statement, compared with it on the sf0.01 tables
and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from flightlake.plans import customers


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    from conftest import data_root

    d = f"{data_root()}/{request.param}"
    return d, duck(d)


def test_customer_table_rows(spark, data):
    d, con = data
    rows = customers.customer_rows(spark, d).select(
        "customer_id", "full_name", "email", "country", "signup_date", "tier", "dataload"
    )
    assert_same_rows(rows, con, customers.CUSTOMER_TABLE_SQL)
