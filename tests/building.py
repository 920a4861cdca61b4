"""Builders for small test inputs. All IPs, SSIDs and device IDs in the tests are synthetic."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ipanchor.functions.clock import DAY_MS
from ipanchor.functions.geodesy import SPHERE_RADIUS_M
from ipanchor.sources.tables import SCHEMAS

JULY_MS = 1_656_633_600_000
BASE_POSITION = (33.9, 35.5)
# Metres per degree of latitude at BASE_POSITION, on the ellipsoid.
METRES_PER_DEGREE_LAT = 110_920.6

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}
_LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Omitted columns are null."""
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        r if isinstance(r, Mapping) else dict(zip(arrow_schema.names, r)) for r in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str
) -> DataFrame:
    """Build a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_tables(
    output_dir: Path, rows_by_table: Mapping[str, list], on_top_of: str | None = None
) -> str:
    """Write all input tables, prepending the rows from the ``on_top_of`` directory if given."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(rows_by_table.get(name, []), schema)
        if on_top_of:
            table = pa.concat_tables(
                [pq.read_table(f"{on_top_of}/{name}.parquet"), table]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_sighting(day: float = 0, at: tuple = BASE_POSITION, **overrides) -> dict:
    """Build a sighting ``day`` days after 1 July 2022. The defaults pass the stage 1 filters."""
    return {
        "country_code": "LBN",
        "ip": "192.0.2.1",
        "ssid": "Cafe",
        "bssid": "0a:00:00:00:00:01",
        "ifa": "device",
        "timestamp_ms": JULY_MS + round(day * DAY_MS),
        "latitude": at[0],
        "longitude": at[1],
        "ptime": 2022080100,
        **overrides,
    }


def make_stage_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a sightings DataFrame with downstream columns. ``network_id`` defaults to "net"."""
    stage_columns = "network_id string, ifas bigint, events bigint, max_distance double, accuracy bigint"
    schema = f"{SCHEMAS['sightings']}, {stage_columns}"
    return make_df(spark, [{"network_id": "net", **row} for row in rows], schema)


def offset_north(distance_m: float) -> tuple[float, float]:
    """Return the position ``distance_m`` metres north of ``BASE_POSITION``."""
    return BASE_POSITION[0] + distance_m / METRES_PER_DEGREE_LAT, BASE_POSITION[1]


def destination_point(
    origin: tuple[float, float], distance_m: float, bearing: float = 0.0
) -> tuple[float, float]:
    """Return the point ``distance_m`` from ``origin`` along a great circle, even across a pole."""
    lat, lon, bearing_rad = map(math.radians, (*origin, bearing))
    up = (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
    north = (
        -math.sin(lat) * math.cos(lon),
        -math.sin(lat) * math.sin(lon),
        math.cos(lat),
    )
    east = (-math.sin(lon), math.cos(lon), 0.0)
    arc = distance_m / SPHERE_RADIUS_M
    x, y, z = (
        u * math.cos(arc)
        + (n * math.cos(bearing_rad) + e * math.sin(bearing_rad)) * math.sin(arc)
        for u, n, e in zip(up, north, east)
    )
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


@contextmanager
def configured(
    spark: SparkSession,
    settings: Mapping[str, str] | None = None,
    at_scale: bool = False,
) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    settings = {**(_LARGE_SCALE_CONFIG if at_scale else {}), **(settings or {})}
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
