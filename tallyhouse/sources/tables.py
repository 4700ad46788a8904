"""Job input tables, each stored as ``<name>.parquet`` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

# Schemas of the daily source files for each warehouse entity.
SOURCE_SCHEMAS = {
    "customers": (
        "customer_id bigint, customer_name string, email string, country string, signup_date date, "
        "customer_segment string"
    ),
    "products": (
        "product_id bigint, product_name string, category string, price decimal(10,2), cost decimal(10,2)"
    ),
    "orders": (
        "order_id bigint, customer_id bigint, order_date date, order_status string, "
        "total_amount decimal(10,2)"
    ),
    "order_items": (
        "order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), "
        "discount_percent decimal(5,2)"
    ),
}

SCHEMAS = {
    **{
        f"landing_{entity}": f"{columns}, landing_date date"
        for entity, columns in SOURCE_SCHEMAS.items()
    },
    "customer_profiles": (
        "row_id bigint, customer_id string, name string, email string, phone string, age int, salary double, "
        "registration_date string, last_login timestamp_ntz, country string, city string, tier string, "
        "status string"
    ),
    "order_feed": (
        "record_id bigint, order_id string, customer_id string, email string, product_id string, "
        "order_date string, country string, category string, quantity int, price double, amount double, "
        "channel string, status string, notes string, received_at timestamp_ntz"
    ),
    "product_catalog": "product_id string, product_name string, category string, unit_price double",
    "basket_orders": (
        "order_id string, customer_id string, customer_name string, email string, products array<string>, "
        "prices array<double>, order_timestamp string, country string, status string"
    ),
    "categories": "category_id bigint, category_name string, parent_category_id bigint",
    "employees": (
        "employee_id string, name string, age int, department string, country string, salary int, "
        "manager_id string, status string, hire_date date"
    ),
    "employee_sales": "sale_id string, employee_id string, sale_date date, amount bigint, product string",
    "employee_file_lines": "file_name string, line_no int, line_text string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid inferring it from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
