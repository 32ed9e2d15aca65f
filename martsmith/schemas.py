"""Declared schemas for the raw layer, the marts and the check reports.

The shop and warehouse-management sources are read with these schemas rather
than with inferred ones, so a source that drifts fails loudly at the scan.
Every type decision lives here so it can change in one place.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T


def _schema(ddl: str) -> T.StructType:
    fields = []
    # Split on commas outside parentheses, so "decimal(12,2)" stays whole.
    for part in re.split(r",(?![^()]*\))", ddl):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], True))
    return T.StructType(fields)


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "smallint": T.ShortType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(12,2)": T.DecimalType(12, 2),
    "decimal(10,3)": T.DecimalType(10, 3),
    "decimal(14,2)": T.DecimalType(14, 2),
    "decimal(18,2)": T.DecimalType(18, 2),
    "decimal(20,2)": T.DecimalType(20, 2),
    "decimal(7,2)": T.DecimalType(7, 2),
    "decimal(7,4)": T.DecimalType(7, 4),
    "decimal(5,4)": T.DecimalType(5, 4),
}


@dataclass(frozen=True)
class TableSpec:
    """One raw table: where it comes from, where it lands and its columns."""

    source: str
    target: str
    schema: T.StructType
    key: str = "id"


COUNTRIES = _schema("id bigint, iso_code string, name string, lat double, lon double")
CITIES = _schema(
    "id bigint, name string, country_iso string, population bigint, lat double, lon double"
)
USERS = _schema(
    "id bigint, email string, full_name string, registered_at timestamp_ntz, "
    "last_login_at timestamp_ntz, signup_lat double, signup_lon double"
)
PRODUCTS = _schema(
    "id bigint, title string, category string, subcategory string, brand string, "
    "color string, sizes string, material string, price decimal(12,2), stock int, "
    "image_url string, description string, created_at timestamp_ntz"
)
ORDERS = _schema(
    "id bigint, user_id bigint, status string, total_amount decimal(12,2), address string, "
    "city_id bigint, country_iso string, order_lat double, order_lon double, "
    "created_at timestamp_ntz"
)
ORDER_ITEMS = _schema(
    "id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(12,2)"
)
CARRIERS = _schema(
    "id bigint, name string, service_level string, base_cost decimal(12,2), "
    "per_kg_cost decimal(12,2), is_active boolean"
)
WAREHOUSES = _schema(
    "id bigint, code string, name string, address string, city string, country_iso string, "
    "lat double, lon double, capacity_units int, is_active boolean, created_at timestamp_ntz"
)
SHIPMENTS = _schema(
    "id bigint, order_id bigint, warehouse_id bigint, carrier_id bigint, "
    "tracking_number string, status string, weight_kg decimal(10,3), total_cost decimal(12,2), "
    "destination_city string, destination_country string, created_at timestamp_ntz, "
    "picked_at timestamp_ntz, packed_at timestamp_ntz, shipped_at timestamp_ntz, "
    "delivered_at timestamp_ntz"
)
INVENTORY = _schema(
    "id bigint, warehouse_id bigint, product_id bigint, quantity_on_hand int, "
    "reserved_qty int, reorder_threshold int, updated_at timestamp_ntz"
)
RETURNS = _schema(
    "id bigint, shipment_id bigint, reason string, refund_amount decimal(12,2), "
    "status string, returned_at timestamp_ntz, processed_at timestamp_ntz"
)
SERVICE_LEVELS = _schema("id bigint, service_level string, max_dispatch_hours int")
SHIPMENT_ITEMS = _schema("id bigint, shipment_id bigint, product_id bigint, quantity int")
STOCK_MOVEMENTS = _schema(
    "id bigint, warehouse_id bigint, product_id bigint, movement_type string, quantity int, "
    "unit_cost decimal(12,2), moved_at timestamp_ntz"
)

# The shop extract: source name, raw name.  The raw name drops the "shop_" prefix.
SHOP_TABLES: tuple[TableSpec, ...] = (
    TableSpec("shop_countries", "countries", COUNTRIES),
    TableSpec("shop_cities", "cities", CITIES),
    TableSpec("shop_users", "users", USERS),
    TableSpec("shop_products", "products", PRODUCTS),
    TableSpec("shop_orders", "orders", ORDERS),
    TableSpec("shop_order_items", "order_items", ORDER_ITEMS),
)

# The warehouse-management extract keeps its wms_ prefix in the raw layer.
WMS_TABLES: tuple[TableSpec, ...] = (
    TableSpec("wms_carriers", "wms_carriers", CARRIERS),
    TableSpec("wms_warehouses", "wms_warehouses", WAREHOUSES),
    TableSpec("wms_shipments", "wms_shipments", SHIPMENTS),
    TableSpec("wms_inventory", "wms_inventory", INVENTORY),
    TableSpec("wms_returns", "wms_returns", RETURNS),
)

ALL_TABLES: tuple[TableSpec, ...] = SHOP_TABLES + WMS_TABLES

# Warehouse tables that analyses read from the source and loads leave out.
MORE_WMS_TABLES: tuple[TableSpec, ...] = (
    TableSpec("wms_service_levels", "wms_service_levels", SERVICE_LEVELS),
    TableSpec("wms_shipment_items", "wms_shipment_items", SHIPMENT_ITEMS),
    TableSpec("wms_stock_movements", "wms_stock_movements", STOCK_MOVEMENTS),
)

SPECS_BY_SOURCE = {spec.source: spec for spec in ALL_TABLES + MORE_WMS_TABLES}

MART_ORDERS = _schema(
    "order_id bigint, user_id bigint, email string, full_name string, status string, "
    "is_delivered boolean, total_amount decimal(12,2), order_date date, "
    "created_at timestamp_ntz, city_id bigint, city_name string, country_iso string, "
    "country_name string, order_lat double, order_lon double, _refreshed_at timestamp"
)
MART_SALES_ITEMS = _schema(
    "order_item_id bigint, order_id bigint, user_id bigint, email string, full_name string, "
    "order_status string, is_delivered boolean, order_date date, "
    "order_created_at timestamp_ntz, product_id bigint, product_title string, "
    "category string, subcategory string, brand string, color string, sizes string, "
    "material string, quantity int, unit_price decimal(12,2), line_amount decimal(18,2), "
    "city_id bigint, city_name string, country_iso string, country_name string, "
    "order_lat double, order_lon double, _refreshed_at timestamp"
)
MART_RFM_CUSTOMERS = _schema(
    "user_id bigint, email string, full_name string, analysis_date date, "
    "last_order_at timestamp_ntz, recency_days int, frequency int, monetary decimal(14,2), "
    "r_score smallint, f_score smallint, m_score smallint, rfm_code string, segment string, "
    "_refreshed_at timestamp"
)

CHECK_REPORT = _schema(
    "check_name string, expected decimal(20,2), actual decimal(20,2), passed boolean"
)
LOAD_REPORT = T.StructType(
    [T.StructField("table_name", T.StringType(), True), T.StructField("rows", T.LongType(), True)]
)
RECONCILE_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType(), True),
        T.StructField("source_rows", T.LongType(), True),
        T.StructField("target_rows", T.LongType(), True),
        T.StructField("passed", T.BooleanType(), True),
    ]
)
