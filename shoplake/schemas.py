"""Declared schemas of the shop's tables and of the warehouse targets.

Silver and warehouse steps never infer types: a CSV or JSON read applies
these schemas, so an empty or odd file cannot change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The eight operational tables of the shop database, as a daily copy delivers them.
OPERATIONAL = {
    "location_areas": _struct(("area_id", _LONG), ("area", _STR)),
    "aisles": _struct(("aisle_id", _LONG), ("aisle", _STR)),
    "departments": _struct(("department_id", _LONG), ("department", _STR)),
    "store_types": _struct(("store_type_id", _LONG), ("type", _STR)),
    "stores": _struct(
        ("store_id", _LONG),
        ("location_area_id", _LONG),
        ("store_type_id", _LONG),
        ("store_code", _STR),
        ("opened_at", _TS),
    ),
    "shoppers": _struct(
        ("id", _LONG),
        ("fullname", _STR),
        ("location_area_id", _LONG),
        ("email", _STR),
        ("registered_at", _TS),
    ),
    "products": _struct(
        ("product_id", _LONG),
        ("product_name", _STR),
        ("aisle_id", _STR),
        ("department_id", _STR),
        ("updated_at", _TS),
    ),
    "order_lines": _struct(
        ("order_id", _LONG),
        ("product_id", _LONG),
        ("client_id", _LONG),
        ("store_id", _LONG),
        ("quantity", _INT),
        ("order_date", _STR),
        ("created_at", _TS),
    ),
}

# One row per response (or response chunk) of the out-of-stock REST feed.
STOCK_FEED = _struct(
    ("feed_id", _LONG),
    ("request_date", _STR),
    ("fetched_at", _TS),
    ("http_status", _INT),
    ("body", _STR),
)

# A response as the feed source yields it: one row per body chunk.
FEED_RESPONSE = _struct(("request_date", _STR), ("http_status", _INT), ("body", _STR))

# A feed record as landed in bronze (JSON Lines); product_id keeps its raw text.
FEED_RECORD = _struct(("date", _STR), ("product_id", _STR))

# The silver history of the feed: one slice of distinct records per run date.
FEED_HISTORY = _struct(("run_date", _DATE), ("date", _STR), ("product_id", _LONG))

# Warehouse targets, columns in the order they are written.
WAREHOUSE = {
    "dimlocationarea": _struct(("id", _LONG), ("areaname", _STR)),
    "dimaisles": _struct(("id", _LONG), ("aislesname", _STR)),
    "dimclient": _struct(("id", _LONG), ("clientname", _STR), ("dimlocationareaid", _LONG)),
    "dimstoretype": _struct(("id", _LONG), ("storetype", _STR)),
    "dimstore": _struct(("id", _LONG), ("dimlocationareaid", _LONG), ("dimstoretypeid", _LONG)),
    "dimdepartment": _struct(("id", _LONG), ("departmentname", _STR)),
    "dimproduct": _struct(
        ("id", _LONG), ("productname", _STR), ("dimaisleid", _INT), ("dimdepartmentid", _INT)
    ),
    "dimorder": _struct(("id", _LONG)),
    "factorder": _struct(
        ("dimorderid", _LONG),
        ("dimproductid", _LONG),
        ("dimclientid", _LONG),
        ("dimstoreid", _LONG),
        ("dimdateid", _DATE),
        ("quantity", _INT),
    ),
    "factoutofstock": _struct(("dimdateid", _DATE), ("dimproductid", _LONG)),
}

# The order fact as earlier runs left it has the fact's schema.
TABLES = dict(OPERATIONAL, stock_feed=STOCK_FEED, dwh_factorder=WAREHOUSE["factorder"])


def schema_of(table: str) -> T.StructType:
    """Declared schema of a source table or warehouse target."""
    if table in TABLES:
        return TABLES[table]
    if table in WAREHOUSE:
        return WAREHOUSE[table]
    raise KeyError(f"no declared schema for table {table!r}")
