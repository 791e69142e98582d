import pytest

from reportlake.operators import silver as silver_ops
from reportlake.plans import jobs

from rowcompare import assert_same_rows


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_silver_matches_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same_rows(jobs.build_silver_records(spark, root), root, silver_ops.BUILD_SILVER_RECORDS_SQL)
