"""Tests for dashboard and endpoint queries backed by a database."""

import pytest

from ordermill.jobs.refresh import refresh
from ordermill.queries.catalog import QUERIES
from ordermill.sources.database import Database
from tests.compare import assert_results_equal, collect_result
from tests.databases import create_embedded_database

ORDERED_REPORTS = [
    "monthly_sales",
    "top_customers",
    "revenue_by_region",
    "delivery_report",
    "sales_page",
]


@pytest.fixture(scope="module")
def address(spark, odd_shop, tmp_path_factory):
    url = create_embedded_database(spark, tmp_path_factory.mktemp("db"))
    refresh(spark, odd_shop, Database(spark, url))
    return url


@pytest.mark.parametrize(
    "report", [*ORDERED_REPORTS, "delivery_all_regions", "sales_for_region"]
)
def test_database_report_matches_file_report(spark, odd_shop, address, report):
    database_result, file_result = (
        collect_result(QUERIES[report](spark, source)) for source in (address, odd_shop)
    )
    assert_results_equal(database_result, file_result)
    if report in ORDERED_REPORTS:
        assert database_result == file_result
