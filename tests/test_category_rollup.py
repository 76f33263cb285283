"""Test that the rollup counts distinct orders exactly for any IDs, without grouping by order."""

from martkit.plans.commerce.expected_sql import CATEGORY_REVENUE_ROLLUP
from martkit.plans.commerce.jobs import category_revenue_rollup
from martkit.plans.commerce.schema import ORDER_ITEMS, ORDERS, PRODUCTS
from tests.support import add_parquet_file, assert_matches_sql


def write_multi_category_orders(folder, order_ids) -> str:
    """Write orders with two Kitchen line items each, plus a Garden item on every third order."""
    add_parquet_file(
        folder,
        PRODUCTS,
        [(1, "Kettle", "Kitchen", "10.00"), (2, "Rake", "Garden", "7.00")],
    )
    orders = [
        (order_id, 1, f"2024-0{1 + n % 2}-05", "completed")
        for n, order_id in enumerate(order_ids)
    ]
    add_parquet_file(folder, ORDERS, orders)
    order_product_pairs = [(order_id, 1) for order_id in order_ids] * 2 + [
        (order_id, 2) for order_id in order_ids[::3]
    ]
    order_items = [
        (n, *pair, 2, "3.50", n % 5 == 0) for n, pair in enumerate(order_product_pairs)
    ]
    return add_parquet_file(folder, ORDER_ITEMS, order_items)


def max_aggregate_output_rows(node) -> int:
    """Return the largest output row count of any aggregate node in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return max_aggregate_output_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return max_aggregate_output_rows(node.plan())
    child_counts = (
        max_aggregate_output_rows(node.children().apply(n))
        for n in range(node.children().size())
    )
    is_aggregation = node.nodeName().endswith("Aggregate")
    return max(
        [
            node.metrics().apply("numOutputRows").value() if is_aggregation else 0,
            *child_counts,
        ]
    )


def test_consecutive_order_ids_share_aggregation_groups(spark, tmp_path):
    data_dir = write_multi_category_orders(tmp_path, range(6400))
    rollup_df = category_revenue_rollup(spark, data_dir)
    assert_matches_sql(rollup_df, data_dir, CATEGORY_REVENUE_ROLLUP)
    # Each of the 100 order ID buckets has 5 groups: 2 categories x 2 months, plus the total.
    assert (
        max_aggregate_output_rows(rollup_df._jdf.queryExecution().executedPlan()) == 500
    )


def test_negative_extreme_and_sparse_order_ids_are_counted_exactly(spark, tmp_path):
    sparse_ids = [n << 40 for n in range(1, 50)]
    extreme_ids = [-(2**63), 1 - 2**63, 2**63 - 2, 2**63 - 1]
    data_dir = write_multi_category_orders(
        tmp_path, [*range(-130, 130), *sparse_ids, *extreme_ids]
    )
    assert_matches_sql(
        category_revenue_rollup(spark, data_dir), data_dir, CATEGORY_REVENUE_ROLLUP
    )
