"""Declared schemas of the warehouse's silver tables and gold relations."""

from pyspark.sql.types import StructType

_DDL = {
    "silver.crm_cust_info": "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
    "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE, dwh_create_date TIMESTAMP_NTZ",
    "silver.crm_prd_info": "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT, "
    "prd_line STRING, prd_start_dt DATE, prd_end_dt DATE, dwh_create_date TIMESTAMP_NTZ",
    "silver.crm_sales_details": "sls_order_nm STRING, sls_prd_key STRING, sls_cust_id BIGINT, "
    "sls_order_dt DATE, sls_ship_dt DATE, sls_due_dt DATE, sls_sales BIGINT, sls_quantity INT, "
    "sls_price BIGINT, dwh_create_date TIMESTAMP_NTZ",
    "silver.erp_cust_az12": "cid STRING, bdate DATE, gen STRING, dwh_create_date TIMESTAMP_NTZ",
    "silver.erp_loc_a101": "cid STRING, cntry STRING, dwh_create_date TIMESTAMP_NTZ",
    "silver.erp_px_cat_g1v2": "id STRING, cat STRING, subcat STRING, maintenance STRING, dwh_create_date TIMESTAMP_NTZ",
    "gold.dim_customers": "customer_key BIGINT, customer_id BIGINT, customer_number STRING, first_name STRING, "
    "last_name STRING, gender STRING, birth_date DATE, country STRING, marital_status STRING, create_date DATE",
    "gold.dim_products": "product_key BIGINT, product_id BIGINT, product_number STRING, product_name STRING, "
    "category_id STRING, category STRING, sub_category STRING, maintenance STRING, cost INT, "
    "product_line STRING, start_date DATE",
    "gold.fact_sales": "order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE, "
    "shipping_date DATE, due_date DATE, sales_amount BIGINT, quantity INT, price BIGINT",
}


def schema(name: str) -> StructType:
    """The StructType of ``layer.table``."""
    return StructType.fromDDL(_DDL[name])


def layer_schemas(layer: str) -> dict[str, StructType]:
    """The StructType of every table of a layer, by table name."""
    return {name.split(".")[1]: schema(name) for name in _DDL if name.startswith(f"{layer}.")}
