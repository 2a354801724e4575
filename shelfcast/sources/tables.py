"""Declared schemas of the raw feeds, the weekly panel and stored forecasts.

Tables are read with these schemas rather than inferred ones, so a feed that
drifts in type fails at the scan instead of silently changing results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _dec(p: int, s: int = 0) -> T.DecimalType:
    return T.DecimalType(p, s)


# Daily extract, one row per store, item and day.
STORE_ITEM_DAYS = T.StructType([
    T.StructField("DATE", T.DateType()),
    T.StructField("STORE", _dec(38)),
    T.StructField("CITY", T.StringType()),
    T.StructField("STATE", T.StringType()),
    T.StructField("OPEN_CLOSED_CODE", T.StringType()),
    T.StructField("UPC", T.StringType()),
    T.StructField("SKU", T.StringType()),
    T.StructField("P_SKU", T.StringType()),
    T.StructField("DESCRIPTION", T.StringType()),
    T.StructField("CLASS_NBR", _dec(19)),
    T.StructField("CLASS_DESC", T.StringType()),
    T.StructField("DEPARTMENT_NBR", _dec(19)),
    T.StructField("DEPARTMENT_DESC", T.StringType()),
    T.StructField("TRANS_CT", _dec(18)),
    T.StructField("QTY_SOLD", _dec(38)),
    T.StructField("NET_SALES", _dec(38, 2)),
])

# Point-of-sale transaction lines as delivered in daily files.
POS_LINES = T.StructType([
    T.StructField("TRANSACTIONDATE", _dec(38)),
    T.StructField("TRANSACTIONKEY", T.StringType()),
    T.StructField("POSCARDNUMBER", T.StringType()),
    T.StructField("STORENUMBER", _dec(38)),
    T.StructField("UPCNUMBER", _dec(38)),
    T.StructField("ITEMNUMBER", T.StringType()),
    T.StructField("ITEMTOTALSALESPRICEAMOUNT", _dec(38, 5)),
    T.StructField("ITEMQUANTITY", _dec(38)),
    T.StructField("TOTALNETPRICEAMOUNT", _dec(38, 5)),
    T.StructField("FILENAME", T.StringType()),
    T.StructField("FILEDATE", _dec(38)),
    T.StructField("ROWNUMBER", _dec(38)),
])

# One row per store, category and day.
STORE_CATEGORY_DAYS = T.StructType([
    T.StructField("DATE", T.DateType()),
    T.StructField("STORE", _dec(38)),
    T.StructField("CATEGORY", T.StringType()),
    T.StructField("CAT_QTY_SOLD", _dec(38)),
    T.StructField("CAT_NET_SALES", _dec(38, 5)),
])

# Weekly panel, one row per retailer, selling object and week.
OBJECT_WEEKS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("retailer_id", T.StringType()),
    T.StructField("object_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("units_sold", T.DoubleType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("margin", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("promo_flag", T.IntegerType()),
    T.StructField("inventory", T.DoubleType()),
])

# Stored forecasts of the weekly panel.
OBJECT_FORECASTS = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("origin_date", T.DateType()),
    T.StructField("date", T.DateType()),
    T.StructField("retailer_id", T.StringType()),
    T.StructField("object_id", T.StringType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

# How often a panel series is promoted.
OBJECT_PROMO_LEVELS = T.StructType([
    T.StructField("retailer_id", T.StringType()),
    T.StructField("object_id", T.StringType()),
    T.StructField("promo_level", T.StringType()),
])

# The unified sales layout every feed is mapped to.
UNIFIED = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("retailer", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("qty_sold", T.DoubleType()),
    T.StructField("net_sales", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "store_item_days": STORE_ITEM_DAYS,
    "pos_lines": POS_LINES,
    "store_category_days": STORE_CATEGORY_DAYS,
    "object_weeks": OBJECT_WEEKS,
    "object_forecasts": OBJECT_FORECASTS,
    "object_promo_levels": OBJECT_PROMO_LEVELS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
