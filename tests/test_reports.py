"""Sales, stock, purchasing and transfer reports agree with independent DuckDB statements."""

import pytest

from stockframe.plans import file_sets, monitor_table, moving_average, partner_stock, promises
from stockframe.plans import replenishment, stock_positions
from stockframe.plans import sales_reports as sr
from stockframe.plans import stock_reports as st
from tests.compare import assert_same

CASES = [
    (sr.sku_lifecycle, sr.SKU_LIFECYCLE_SQL),
    (sr.new_sku_sales, sr.NEW_SKU_SALES_SQL),
    (sr.size_curve, sr.SIZE_CURVE_SQL),
    (sr.price_realization, sr.PRICE_REALIZATION_SQL),
    (sr.order_basket_size, sr.ORDER_BASKET_SIZE_SQL),
    (sr.top_skus_per_month, sr.TOP_SKUS_PER_MONTH_SQL),
    (sr.rolling_3m_sales, sr.ROLLING_3M_SALES_SQL),
    (sr.ytd_sales, sr.YTD_SALES_SQL),
    (sr.sales_gap_fill, sr.SALES_GAP_FILL_SQL),
    (sr.sales_spike_flags, sr.SALES_SPIKE_FLAGS_SQL),
    (sr.channel_mix_share, sr.CHANNEL_MIX_SHARE_SQL),
    (sr.sales_yoy_growth, sr.SALES_YOY_GROWTH_SQL),
    (sr.gross_margin_monthly, sr.GROSS_MARGIN_MONTHLY_SQL),
    (sr.return_rate_monthly, sr.RETURN_RATE_MONTHLY_SQL),
    (sr.cancellation_rate, sr.CANCELLATION_RATE_SQL),
    (sr.warehouse_sales_monthly, sr.WAREHOUSE_SALES_MONTHLY_SQL),
    (sr.abc_classification, sr.ABC_CLASSIFICATION_SQL),
    (sr.sku_abc_by_channel, sr.SKU_ABC_BY_CHANNEL_SQL),
    (sr.purchase_vs_sales_balance, sr.PURCHASE_VS_SALES_BALANCE_SQL),
    (sr.category_rollup, sr.CATEGORY_ROLLUP_SQL),
    (sr.channel_category_cube, sr.CHANNEL_CATEGORY_CUBE_SQL),
    (st.sell_through_monthly, st.SELL_THROUGH_MONTHLY_SQL),
    (st.months_of_cover, st.MONTHS_OF_COVER_SQL),
    (st.stockout_months, st.STOCKOUT_MONTHS_SQL),
    (st.dead_stock, st.DEAD_STOCK_SQL),
    (st.inventory_reconciliation, st.INVENTORY_RECONCILIATION_SQL),
    (st.projected_stock, st.PROJECTED_STOCK_SQL),
    (st.stock_value_by_warehouse, st.STOCK_VALUE_BY_WAREHOUSE_SQL),
    (st.open_po_aging, st.OPEN_PO_AGING_SQL),
    (st.supplier_lead_time, st.SUPPLIER_LEAD_TIME_SQL),
    (st.supplier_on_time_rate, st.SUPPLIER_ON_TIME_RATE_SQL),
    (st.transfers_in_transit, st.TRANSFERS_IN_TRANSIT_SQL),
    (st.region_net_transfer, st.REGION_NET_TRANSFER_SQL),
    (stock_positions.stock_position_by_location, stock_positions.STOCK_POSITION_BY_LOCATION_SQL),
    (stock_positions.stock_shrinkage, stock_positions.STOCK_SHRINKAGE_SQL),
    (stock_positions.lost_sales_estimate, stock_positions.LOST_SALES_ESTIMATE_SQL),
    (promises.store_allocation_plan, promises.STORE_ALLOCATION_PLAN_SQL),
    (promises.order_promise_dates, promises.ORDER_PROMISE_DATES_SQL),
    (moving_average.stock_value_month_end, moving_average.STOCK_VALUE_MONTH_END_SQL),
    (file_sets.feed_quantities, file_sets.FEED_QUANTITIES_SQL),
    (monitor_table.inventory_monitor_table, monitor_table.INVENTORY_MONITOR_TABLE_SQL),
    (replenishment.replenishment_plan, replenishment.REPLENISHMENT_PLAN_SQL),
    (partner_stock.partner_stock_balance, partner_stock.PARTNER_STOCK_BALANCE_SQL),
]


@pytest.mark.parametrize("build, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, build, sql):
    assert_same(build(spark, sf001), sf001, sql)
