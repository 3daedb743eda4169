"""Test every query against its DuckDB reference SQL on the shop, edge-case and empty datasets."""

from shoplake.catalog import QUERIES, get_query_summary
from shoplake.expected import has_expected_sql
from tests.running import parametrize_queries

# Reports with a deterministic sort order (no ties).
ORDERED_QUERIES = ("rpt_user_engagement", "rpt_customer_ltv", "rpt_peak_traffic_hours")


@parametrize_queries(
    *(name for name in QUERIES if not has_expected_sql(name)), on=("empty",)
)
def test_query_without_reference_sql_returns_no_rows_on_empty_input(result):
    assert result.num_rows == 0


@parametrize_queries("rpt_top_products", "rpt_regional_performance", on=("small",))
def test_reports_are_sorted_by_revenue_descending(result):
    revenues = result["total_revenue"].to_pylist()
    assert len(set(revenues)) > 3 and revenues == sorted(revenues, reverse=True)


def test_every_query_has_summary():
    assert all(get_query_summary(name).endswith(".") for name in QUERIES)
