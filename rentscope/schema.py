"""Column layout of the pair table and the flat catalog.

A pair row joins a *subject* (the flat being valued, prefix ``a_``) with a
*comparable* listing offered as evidence (prefix ``b_``).  Both roles carry
the same attributes; the subject's price arrives as ``a_target`` and is
renamed ``a_price`` on load.
"""

from __future__ import annotations

from pyspark.sql import types as T

SUBJECT = "a_"
COMPARABLE = "b_"
ROLES = (SUBJECT, COMPARABLE)

# The flat attributes shared by both roles, in export order, with their types.
ATTRIBUTES: list[tuple[str, T.DataType]] = [
    ("offer_id", T.LongType()),
    ("price", T.DoubleType()),
    ("n_photos", T.IntegerType()),
    ("source", T.IntegerType()),
    ("house_guid", T.StringType()),
    ("house_lat", T.DoubleType()),
    ("house_lon", T.DoubleType()),
    ("floor", T.IntegerType()),
    ("rooms", T.IntegerType()),
    ("renovation", T.StringType()),
    ("repair_class_id", T.DoubleType()),
    ("quality_class_id", T.DoubleType()),
    ("quality", T.DoubleType()),
    ("balconies", T.DoubleType()),
    ("loggias", T.DoubleType()),
    ("area_total", T.DoubleType()),
    ("living_area", T.DoubleType()),
    ("kitchen_area", T.DoubleType()),
    ("built_year_fillna_own", T.DoubleType()),
    ("built_year_fillna_sim_low", T.DoubleType()),
    ("entrance_count", T.DoubleType()),
    ("elevators_count", T.DoubleType()),
    ("floors_fillna_own", T.DoubleType()),
    ("wall_material_fillna_own", T.DoubleType()),
    ("wall_material_fillna_sim_low", T.DoubleType()),
    ("ceiling_height_fillna_own", T.DoubleType()),
    ("flat_class_mean", T.DoubleType()),
    ("is_apartment_mean", T.DoubleType()),
    ("region", T.StringType()),
    ("amenities", T.StringType()),
    ("infrastructure", T.StringType()),
    ("commission", T.DoubleType()),
    ("deposit", T.DoubleType()),
    ("haggle", T.BooleanType()),
    ("communal_payments", T.DoubleType()),
]
ATTRIBUTE_NAMES = [name for name, _ in ATTRIBUTES]
ATTRIBUTE_TYPES = dict(ATTRIBUTES)

# Columns that belong to the pair rather than to one role.
PAIR_DATES = ["a_actual_dt", "b_valid_from", "b_valid_to"]
EXTRACT_COLUMN = "extract_month"
PRICE_RATIO = "price_coeff"

# Text columns that hold a list written out as text.
LIST_TEXT_COLUMNS = ["amenities", "infrastructure"]


def raw_name(prefix: str, attribute: str) -> str:
    """Column name of an attribute in the raw export (subject price is ``a_target``)."""
    if prefix == SUBJECT and attribute == "price":
        return "a_target"
    return prefix + attribute


def _role_fields(prefix: str, *, raw: bool) -> list[T.StructField]:
    return [
        T.StructField(raw_name(prefix, name) if raw else prefix + name, dtype, True)
        for name, dtype in ATTRIBUTES
    ]


def _tail_fields() -> list[T.StructField]:
    return [
        T.StructField("a_actual_dt", T.TimestampNTZType(), True),
        T.StructField("b_valid_from", T.TimestampNTZType(), True),
        T.StructField("b_valid_to", T.TimestampNTZType(), True),
        T.StructField(EXTRACT_COLUMN, T.DateType(), True),
    ]


# Declared schema of one monthly export: 35 subject columns, 35 comparable
# columns, then the three dates and the extract month (74 columns).
RAW_PAIR_SCHEMA = T.StructType(
    _role_fields(SUBJECT, raw=True) + _role_fields(COMPARABLE, raw=True) + _tail_fields()
)

# Schema of the loaded pair table: the export with ``a_price`` and ``price_coeff``.
LOADED_PAIR_SCHEMA = T.StructType(
    _role_fields(SUBJECT, raw=False)
    + _role_fields(COMPARABLE, raw=False)
    + _tail_fields()
    + [T.StructField(PRICE_RATIO, T.DoubleType(), True)]
)
LOADED_COLUMNS = LOADED_PAIR_SCHEMA.fieldNames()

CATALOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ATTRIBUTES])
CATALOG_COLUMNS = CATALOG_SCHEMA.fieldNames()
