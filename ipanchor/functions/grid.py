"""3D grid indexing that lets Spark run a proximity search as an equi-join."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from ipanchor.functions.geodesy import EQUATORIAL_RADIUS_M

# Block width as a multiple of the search radius. Wider blocks replicate each query point to fewer
# neighbouring blocks (3.4 on average at this value) but yield more candidates per block.
BLOCK_RADII = 4

# The three cell coordinates are packed into a single bigint.
_CELLS_PER_AXIS = 2**21
MIN_CELL_SIDE_M = 2 * EQUATORIAL_RADIUS_M / (_CELLS_PER_AXIS - 2)


def grid_cell_id(point: str, side_m: float) -> Column:
    """Return the globally unique id of the grid cell containing ``point``."""
    if side_m < MIN_CELL_SIDE_M:
        raise ValueError(
            f"cells must be at least {MIN_CELL_SIDE_M:.1f} m wide, not {side_m:.1f}"
        )
    x, y, z = (f"floor({point}.{axis} / {side_m}D)" for axis in "xyz")
    return F.expr(f"({x} * {_CELLS_PER_AXIS} + {y}) * {_CELLS_PER_AXIS} + {z}")


def cube_hash(point: str, side_m: float) -> Column:
    """Hash the cube containing ``point``. Supports any cube size, but hashes may collide."""
    return F.expr(_cube_hash_sql([f"{point}.{axis}" for axis in "xyz"], side_m))


def block_hash(point: str, radius_m: float) -> Column:
    """Hash the block containing ``point``. Collisions only add extra join candidates."""
    return cube_hash(point, _block_side(radius_m))


def neighbouring_block_hashes(box_min: str, box_max: str, radius_m: float) -> Column:
    """Return the hashes of the one to eight blocks within ``radius_m`` of a bounding box.

    The box may be a single point and must not be wider than the radius.
    """
    margin = f"{radius_m * 1.001 + 0.001}D"
    corners = product(
        *[(f"({box_min}.{a} - {margin})", f"({box_max}.{a} + {margin})") for a in "xyz"]
    )
    hashes_sql = ", ".join(
        _cube_hash_sql(corner, _block_side(radius_m)) for corner in corners
    )
    return F.expr(f"array_distinct(array({hashes_sql}))")


def _block_side(radius_m: float) -> float:
    return max(BLOCK_RADII * radius_m, 1.0)


def _cube_hash_sql(coordinates: Iterable[str], side_m: float) -> str:
    return (
        "xxhash64("
        + ", ".join(f"floor({value} / {side_m}D)" for value in coordinates)
        + ")"
    )
