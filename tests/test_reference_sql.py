"""Every query that has reference SQL returns what that SQL returns, at two scales and on odd data."""

import pytest

from ordermesh import jobs
from ordermesh.plans import campaigns, customers, funnels, marts, orders, quality
from tests.reference import assert_same

CASES = {
    "restaurant_map": orders.RESTAURANT_MAP_SQL,
    "fact_orders": orders.FACT_ORDERS_SQL,
    "dim_customers": orders.DIM_CUSTOMERS_SQL,
    "dim_customers_protected": orders.DIM_CUSTOMERS_PROTECTED_SQL,
    "fact_order_items": orders.FACT_ORDER_ITEMS_SQL,
    "agg_platform_daily": marts.AGG_PLATFORM_DAILY_SQL,
    "agg_restaurant_daily": marts.AGG_RESTAURANT_DAILY_SQL,
    "agg_customer_behavior": marts.AGG_CUSTOMER_BEHAVIOR_SQL,
    "abandoned_carts": customers.ABANDONED_CARTS_SQL,
    "customer_retention": customers.CUSTOMER_RETENTION_SQL,
    "customer_channel_profile": customers.CUSTOMER_CHANNEL_PROFILE_SQL,
    "campaign_revenue": customers.CAMPAIGN_REVENUE_SQL,
    "dish_pairs": customers.DISH_PAIRS_SQL,
}
for module in (funnels, campaigns, quality):
    CASES.update(getattr(module, "REFERENCE_SQL", {}))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    assert_same(getattr(jobs, name)(spark, root), root, CASES[name])
