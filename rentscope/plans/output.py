"""Projecting a job's result onto its published columns and types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_columns(spec: str) -> list[tuple[str, str]]:
    """``"a bigint, b double"`` -> ``[("a", "bigint"), ("b", "double")]``."""
    out = []
    for part in spec.split(","):
        name, dtype = part.strip().split(None, 1)
        out.append((name, dtype.strip()))
    return out


def publish(df: DataFrame, spec: str) -> DataFrame:
    """Select the published columns in order, cast to their published types."""
    return df.select(*[F.col(f"`{name}`").cast(dtype).alias(name) for name, dtype in parse_columns(spec)])


LOADED_VIEW = (
    "a_offer_id bigint, b_offer_id bigint, a_actual_dt timestamp_ntz, b_valid_from timestamp_ntz, "
    "b_valid_to timestamp_ntz, extract_month date, a_price double, b_price double, price_coeff double, "
    "a_quality double, b_quality double, a_kitchen_area double, b_kitchen_area double, a_house_guid string, "
    "b_house_guid string, a_region string, a_amenities string, b_infrastructure string, a_n_photos int, "
    "b_area_total double"
)

CATALOG_VIEW = (
    "offer_id bigint, price double, n_photos int, source int, house_guid string, house_lat double, "
    "house_lon double, floor int, rooms int, renovation string, repair_class_id double, quality_class_id double, "
    "quality double, balconies double, loggias double, area_total double, living_area double, kitchen_area double, "
    "built_year_fillna_own double, built_year_fillna_sim_low double, entrance_count double, elevators_count double, "
    "floors_fillna_own double, wall_material_fillna_own double, wall_material_fillna_sim_low double, "
    "ceiling_height_fillna_own double, flat_class_mean double, is_apartment_mean double, region string, "
    "amenities string, infrastructure string, commission double, deposit double, haggle boolean, "
    "communal_payments double"
)
