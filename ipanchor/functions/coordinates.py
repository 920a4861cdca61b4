"""Column expressions for validating, rounding and aggregating coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ipanchor.functions.geodesy import geodesic_m

POSITION_COLUMNS = ("latitude", "longitude")


def is_in_coordinate_range(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Return whether both coordinates are in range. Zero is in range; null and NaN give false."""
    return F.expr(f"coalesce(abs({latitude}) <= 90 AND abs({longitude}) <= 180, false)")


def has_valid_position(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Return whether both coordinates are in range and non-zero (devices send zero with no fix)."""
    return is_in_coordinate_range(latitude, longitude) & F.expr(
        f"{latitude} != 0 AND {longitude} != 0"
    )


def cleaned_position() -> dict[str, Column]:
    """Return latitude and longitude, each independently set to null if zero or out of range."""
    return {
        "latitude": F.expr("IF(abs(latitude) <= 90 AND latitude != 0, latitude, NULL)"),
        "longitude": F.expr(
            "IF(abs(longitude) <= 180 AND longitude != 0, longitude, NULL)"
        ),
    }


def fast_round(column: str, digits: int) -> Column:
    """Round exactly like Spark's ``round`` (ties away from zero), but several times faster.

    ``round`` converts every double to a decimal string. Only values close to a tie need that.
    """
    scaled = f"({column} * 1e{digits}D)"
    use_fast_path = f"abs({scaled}) < 1e12D AND abs({scaled} - rint({scaled})) < 0.499D"
    return F.expr(
        f"IF({use_fast_path}, rint({scaled}) / 1e{digits}D + 0D, round({column}, {digits}))"
    )


def mean_position(weight: str | None = None) -> list[Column]:
    """Return aggregates for the mean latitude and longitude, ignoring nulls per column.

    If all values are equal, that exact value is returned to avoid floating-point error. Rows of one
    network therefore keep an identical position, which can be used as a grouping key downstream.
    """

    def build_mean_sql(c: str) -> str:
        if weight is None:
            return f"avg({c})"
        return f"sum({c} * {weight}) / sum(IF({c} IS NULL, NULL, {weight}))"

    return [
        F.expr(f"IF(min({c}) = max({c}), min({c}), {build_mean_sql(c)}) AS {c}")
        for c in POSITION_COLUMNS
    ]


def bounding_box() -> list[Column]:
    """Return aggregates for the ``south``, ``west``, ``north`` and ``east`` position bounds."""
    return [
        F.min("latitude").alias("south"),
        F.min("longitude").alias("west"),
        F.max("latitude").alias("north"),
        F.max("longitude").alias("east"),
    ]


def box_diagonal_m() -> Column:
    """Return the geodesic length of the box diagonal, from the ``bounding_box`` columns."""
    return geodesic_m("south", "west", "north", "east")


def ceil_to_multiple(distance_m: Column, step_m: int) -> Column:
    """Round ``distance_m`` up to a multiple of ``step_m``, as a bigint."""
    return F.ceil(distance_m / step_m) * step_m
