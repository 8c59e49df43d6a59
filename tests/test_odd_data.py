"""Every report that has SQL, run on the small tables with NULLs, repeated rows and
repeated keys, against the same SQL."""

import duckdb
import pytest

from callscope.schemas import SCHEMAS
from tests import (test_added_reports, test_calls, test_ivr_and_test_drivers, test_orders, test_outbound,
                   test_tickets)
from tests.conftest import DATA_ROOT
from tests.compare import assert_same_rows

ODD_DIR = DATA_ROOT / "odd"
CASES = (test_orders.CASES + test_calls.CASES + test_ivr_and_test_drivers.CASES + test_tickets.CASES
         + test_outbound.CASES + test_added_reports.CASES)


@pytest.fixture(scope="module")
def odd_duck():
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{ODD_DIR}/{name}.parquet')")
    yield con
    con.close()


@pytest.mark.skipif(not ODD_DIR.exists(), reason="no odd-row tables next to the scale folders")
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, odd_duck, job, sql):
    assert_same_rows(job(spark, str(ODD_DIR)), odd_duck, sql)
