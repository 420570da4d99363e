"""Catalogue of the warehouse jobs: each takes (spark, bronze folder) and returns a
DataFrame; most also carry reference SQL (DuckDB dialect over the bronze tables)
stating what they return."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import catalog_reports
from tessera.plans import customer_reports
from tessera.plans import customer_duplicates
from tessera.plans import customer_keys
from tessera.plans import deliveries
from tessera.plans import delivery_load
from tessera.plans import estimates
from tessera.plans import fact_delta
from tessera.plans import foreign_keys
from tessera.plans import gold
from tessera.plans import identity
from tessera.plans import join_forecast
from tessera.plans import late_lines
from tessera.plans import line_changes
from tessera.plans import load_drift
from tessera.plans import loads
from tessera.plans import mining
from tessera.plans import quality
from tessera.plans import sales_reports
from tessera.plans import silver
from tessera.streaming import feeds as streams


@dataclass(frozen=True)
class Job:
    run: Callable[[SparkSession, str], DataFrame]
    reference_sql: str | None = None


JOBS: dict[str, Job] = {
    "silver_customers": Job(silver.silver_customers_job, gold.SILVER_CUSTOMERS_SQL),
    "silver_products": Job(silver.silver_products_job, gold.SILVER_PRODUCTS_SQL),
    "silver_sales": Job(silver.silver_sales_job, gold.SILVER_SALES_SQL),
    "silver_demographics": Job(silver.silver_demographics_job, gold.SILVER_DEMOGRAPHICS_SQL),
    "silver_locations": Job(silver.silver_locations_job, gold.SILVER_LOCATIONS_SQL),
    "silver_categories": Job(silver.silver_categories_job, gold.SILVER_CATEGORIES_SQL),
    "dim_customers": Job(gold.dim_customers_job, gold.DIM_CUSTOMERS_SQL),
    "dim_products": Job(gold.dim_products_job, gold.DIM_PRODUCTS_SQL),
    "fact_sales": Job(gold.fact_sales_job, gold.FACT_SALES_SQL),
    "monthly_sales": Job(sales_reports.monthly_sales_job, sales_reports.MONTHLY_SALES_SQL),
    "daily_sales": Job(sales_reports.daily_sales_job, sales_reports.DAILY_SALES_SQL),
    "sales_by_country_year": Job(sales_reports.sales_by_country_year_job, sales_reports.SALES_BY_COUNTRY_YEAR_SQL),
    "sales_by_category": Job(sales_reports.sales_by_category_job, sales_reports.SALES_BY_CATEGORY_SQL),
    "product_line_share": Job(sales_reports.product_line_share_job, sales_reports.PRODUCT_LINE_SHARE_SQL),
    "running_monthly_revenue": Job(sales_reports.running_monthly_revenue_job, sales_reports.RUNNING_MONTHLY_REVENUE_SQL),
    "category_growth_yoy": Job(sales_reports.category_growth_yoy_job, sales_reports.CATEGORY_GROWTH_YOY_SQL),
    "fulfilment_times": Job(sales_reports.fulfilment_times_job, sales_reports.FULFILMENT_TIMES_SQL),
    "order_summary": Job(sales_reports.order_summary_job, sales_reports.ORDER_SUMMARY_SQL),
    "sales_cube": Job(sales_reports.sales_cube_job, sales_reports.SALES_CUBE_SQL),
    "shipping_by_country": Job(sales_reports.shipping_by_country_job, sales_reports.SHIPPING_BY_COUNTRY_SQL),
    "sales_by_gender_marital": Job(sales_reports.sales_by_gender_marital_job, sales_reports.SALES_BY_GENDER_MARITAL_SQL),
    "sales_by_age_band": Job(sales_reports.sales_by_age_band_job, sales_reports.SALES_BY_AGE_BAND_SQL),
    "country_category_pivot": Job(sales_reports.country_category_pivot_job, sales_reports.COUNTRY_CATEGORY_PIVOT_SQL),
    "top_products_by_category": Job(sales_reports.top_products_by_category_job, sales_reports.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "product_pair_affinity": Job(sales_reports.product_pair_affinity_job, sales_reports.PRODUCT_PAIR_AFFINITY_SQL),
    "customer_lifetime_summary": Job(customer_reports.customer_lifetime_summary_job, customer_reports.CUSTOMER_LIFETIME_SUMMARY_SQL),
    "top_customers": Job(customer_reports.top_customers_job, customer_reports.TOP_CUSTOMERS_SQL),
    "rfm_scores": Job(customer_reports.rfm_scores_job, customer_reports.RFM_SCORES_SQL),
    "cohort_retention": Job(customer_reports.cohort_retention_job, customer_reports.COHORT_RETENTION_SQL),
    "new_vs_returning_revenue": Job(customer_reports.new_vs_returning_revenue_job, customer_reports.NEW_VS_RETURNING_REVENUE_SQL),
    "dormant_customers": Job(customer_reports.dormant_customers_job, customer_reports.DORMANT_CUSTOMERS_SQL),
    "customer_demographics_summary": Job(customer_reports.customer_demographics_summary_job, customer_reports.CUSTOMER_DEMOGRAPHICS_SUMMARY_SQL),
    "customer_360": Job(customer_reports.customer_360_job, customer_reports.CUSTOMER_360_SQL),
    "interpurchase_intervals": Job(customer_reports.interpurchase_intervals_job, customer_reports.INTERPURCHASE_INTERVALS_SQL),
    "stratified_order_sample": Job(customer_reports.stratified_order_sample_job, None),
    "product_catalog_summary": Job(catalog_reports.product_catalog_summary_job, catalog_reports.PRODUCT_CATALOG_SUMMARY_SQL),
    "product_version_history": Job(catalog_reports.product_version_history_job, catalog_reports.PRODUCT_VERSION_HISTORY_SQL),
    "product_cost_changes": Job(catalog_reports.product_cost_changes_job, catalog_reports.PRODUCT_COST_CHANGES_SQL),
    "sales_at_version_cost": Job(catalog_reports.sales_at_version_cost_job, catalog_reports.SALES_AT_VERSION_COST_SQL),
    "margin_by_category_month": Job(catalog_reports.margin_by_category_month_job, catalog_reports.MARGIN_BY_CATEGORY_MONTH_SQL),
    "product_interval_anomalies": Job(catalog_reports.product_interval_anomalies_job, catalog_reports.PRODUCT_INTERVAL_ANOMALIES_SQL),
    "customer_history_scd2": Job(catalog_reports.customer_history_scd2_job, catalog_reports.CUSTOMER_HISTORY_SCD2_SQL),
    "customer_history_merge": Job(catalog_reports.customer_history_merge_job, catalog_reports.CUSTOMER_HISTORY_MERGE_SQL),
    "dense_key_assignment": Job(catalog_reports.dense_key_assignment_job, catalog_reports.DENSE_KEY_ASSIGNMENT_SQL),
    "column_profile": Job(quality.column_profile_job, quality.COLUMN_PROFILE_SQL),
    "exact_duplicate_rows": Job(quality.exact_duplicate_rows_job, quality.EXACT_DUPLICATE_ROWS_SQL),
    "duplicate_customer_ids": Job(quality.duplicate_customer_ids_job, quality.DUPLICATE_CUSTOMER_IDS_SQL),
    "code_value_audit": Job(quality.code_value_audit_job, quality.CODE_VALUE_AUDIT_SQL),
    "sales_date_quality": Job(quality.sales_date_quality_job, quality.SALES_DATE_QUALITY_SQL),
    "measure_repair_audit": Job(quality.measure_repair_audit_job, quality.MEASURE_REPAIR_AUDIT_SQL),
    "orphan_sales_report": Job(quality.orphan_sales_report_job, quality.ORPHAN_SALES_REPORT_SQL),
    "customer_match_report": Job(quality.customer_match_report_job, quality.CUSTOMER_MATCH_REPORT_SQL),
    "dimension_fanout_report": Job(quality.dimension_fanout_report_job, quality.DIMENSION_FANOUT_REPORT_SQL),
    "load_reconciliation": Job(quality.load_reconciliation_job, quality.LOAD_RECONCILIATION_SQL),
    "ingest_delivery_quarantine": Job(deliveries.ingest_delivery_quarantine_job, deliveries.INGEST_DELIVERY_QUARANTINE_SQL),
    "load_bronze": Job(deliveries.load_bronze_job, deliveries.LOAD_BRONZE_SQL),
    "delivery_file_report": Job(deliveries.delivery_file_report_job, deliveries.DELIVERY_FILE_REPORT_SQL),
    "length_limit_violations": Job(deliveries.length_limit_violations_job, deliveries.LENGTH_LIMIT_VIOLATIONS_SQL),
    "customer_upsert": Job(deliveries.customer_upsert_job, deliveries.CUSTOMER_UPSERT_SQL),
    "customer_change_capture": Job(deliveries.customer_change_capture_job, deliveries.CUSTOMER_CHANGE_CAPTURE_SQL),
    "sales_incremental_append": Job(deliveries.sales_incremental_append_job, deliveries.SALES_INCREMENTAL_APPEND_SQL),
    "load_silver": Job(loads.load_silver_job, loads.LOAD_SILVER_SQL),
    "load_gold": Job(loads.load_gold_job, loads.LOAD_GOLD_SQL),
    "warehouse_refresh": Job(loads.warehouse_refresh_job, loads.WAREHOUSE_REFRESH_SQL),
    "export_fact_by_month": Job(loads.export_fact_by_month_job, loads.EXPORT_FACT_BY_MONTH_SQL),
    "warehouse_delivery_load": Job(delivery_load.warehouse_delivery_load_job, delivery_load.WAREHOUSE_DELIVERY_LOAD_SQL),
    "fact_delta": Job(fact_delta.fact_delta_job, fact_delta.FACT_DELTA_SQL),
    "foreign_key_candidates": Job(foreign_keys.foreign_key_candidates_job, foreign_keys.FOREIGN_KEY_CANDIDATES_SQL),
    "join_fanout_forecast": Job(join_forecast.join_fanout_forecast_job, join_forecast.JOIN_FANOUT_FORECAST_SQL),
    "load_drift_report": Job(load_drift.load_drift_report_job),
    "stable_customer_keys": Job(customer_keys.stable_customer_keys_job, customer_keys.STABLE_CUSTOMER_KEYS_SQL),
    "sales_late_line_impact": Job(late_lines.sales_late_line_impact_job, late_lines.SALES_LATE_LINE_IMPACT_SQL),
    "sales_change_load": Job(line_changes.sales_change_load_job, line_changes.SALES_CHANGE_LOAD_SQL),
    "possible_duplicate_customers": Job(customer_duplicates.possible_duplicate_customers_job),
    "stream_delivery_ingest": Job(streams.stream_delivery_ingest_job, streams.STREAM_DELIVERY_INGEST_SQL),
    "stream_sales_enrichment": Job(streams.stream_sales_enrichment_job, streams.STREAM_SALES_ENRICHMENT_SQL),
    "stream_daily_order_revenue": Job(streams.stream_daily_order_revenue_job, streams.STREAM_DAILY_ORDER_REVENUE_SQL),
    "stream_customer_latest": Job(streams.stream_customer_latest_job, streams.STREAM_CUSTOMER_LATEST_SQL),
    "stream_arrival_monitor": Job(streams.stream_arrival_monitor_job, streams.STREAM_ARRIVAL_MONITOR_SQL),
    "approx_distinct_customers_by_month": Job(estimates.approx_distinct_customers_by_month_job, None),
    "approx_order_value_quantiles": Job(estimates.approx_order_value_quantiles_job, None),
    "heavy_hitter_products": Job(estimates.heavy_hitter_products_job, estimates.HEAVY_HITTER_PRODUCTS_SQL),
    "customer_identity_resolution": Job(identity.customer_identity_resolution_job, identity.CUSTOMER_IDENTITY_RESOLUTION_SQL),
    "customer_segmentation": Job(mining.customer_segmentation_job),
    "repeat_purchase_propensity": Job(mining.repeat_purchase_propensity_job),
    "category_demand_forecast": Job(mining.category_demand_forecast_job),
    "product_recommendations": Job(mining.product_recommendations_job),
}
