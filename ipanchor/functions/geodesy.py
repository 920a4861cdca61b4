"""Column expressions for distances on the Earth, in metres.

Arguments name columns that hold degrees. A null coordinate gives a null distance. The formulas are
SQL strings, which stay close to mathematical notation and are sent to the JVM in a single call.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The WGS-84 ellipsoid, and the sphere on which positions are clustered.
EQUATORIAL_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257223563
SPHERE_RADIUS_M = 6371000.0

# Shorter distances are floating-point noise and must not round a zero accuracy radius up a step.
RESOLUTION_M = 0.001

_POLAR_RADIUS_M = EQUATORIAL_RADIUS_M * (1 - FLATTENING)
_SECOND_ECCENTRICITY_SQUARED = (EQUATORIAL_RADIUS_M / _POLAR_RADIUS_M) ** 2 - 1
_NEARBY_DEGREES = 0.1
_NEAR_ANTIPODAL_DEGREES = 160
_REFINEMENT_STEPS = 3
_BISECTION_STEPS = 30


@dataclass(frozen=True)
class EarthModel:
    """An Earth model that maps positions to Earth-centred Cartesian (ECEF) coordinates.

    Euclidean distances between these points need no special case at the poles or the antimeridian.
    """

    radius_m: float
    flattening: float = 0.0

    def point(self, latitude: str = "latitude", longitude: str = "longitude") -> Column:
        """Convert a position to an ECEF ``struct<x, y, z>``, in metres."""
        axis_distance, z = self._meridian_section(latitude)
        return F.expr(
            f"named_struct('x', {axis_distance} * cos(radians({longitude})),"
            f" 'y', {axis_distance} * sin(radians({longitude})), 'z', {z})"
        )

    def chord(self, arc_m: float) -> float:
        """Convert the surface distance ``arc_m`` to a chord length."""
        return 2 * self.radius_m * math.sin(min(arc_m / self.radius_m, math.pi) / 2)

    def arc(self, chord: str) -> str:
        """Return SQL that converts the chord length ``chord`` to a surface distance.

        Exact on a sphere. On the ellipsoid the error is 0.02 micrometres at 1 km and 0.02 mm at
        10 km; use ``geodesic_m`` for long distances.
        """
        diameter = f"{2 * self.radius_m}D"
        arc = f"{diameter} * nanvl(asin({chord} / {diameter}), pi() / 2)"
        return f"IF({chord} < {RESOLUTION_M}D, 0D, {arc})"

    def short_way(self, lat1: str, lon1: str, lat2: str, lon2: str) -> str:
        """Return SQL for the ``arc`` between two positions; accurate enough for local thresholds."""
        axis_distance1, z1 = self._meridian_section(lat1)
        axis_distance2, z2 = self._meridian_section(lat2)
        return self.arc(
            f"sqrt(pow({axis_distance1} - {axis_distance2}, 2) + pow({z1} - {z2}, 2)"
            f" + 4 * {axis_distance1} * {axis_distance2} * pow(sin(radians({lon2} - {lon1}) / 2), 2))"
        )

    def _meridian_section(self, latitude: str) -> tuple[str, str]:
        """Return SQL for a latitude's distance from the polar axis and its ECEF z coordinate."""
        sin_lat = f"sin(radians({latitude}))"
        cos_lat = f"cos(radians({latitude}))"
        axis_ratio_squared = (1 - self.flattening) ** 2
        normal_radius = f"{self.radius_m}D"
        if self.flattening:
            normal_radius += (
                f" / sqrt(1 - {1 - axis_ratio_squared}D * pow({sin_lat}, 2))"
            )
        return (
            f"({normal_radius} * {cos_lat})",
            f"({normal_radius} * {axis_ratio_squared}D * {sin_lat})",
        )


SPHERE = EarthModel(SPHERE_RADIUS_M)
WGS84 = EarthModel(EQUATORIAL_RADIUS_M, FLATTENING)


def squared_distance(point1: str, point2: str) -> str:
    """Return SQL for the squared Euclidean distance between two ``struct<x, y, z>`` points."""
    return (
        "("
        + " + ".join(f"pow({point1}.{axis} - {point2}.{axis}, 2)" for axis in "xyz")
        + ")"
    )


def great_circle_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the great-circle distance on a sphere of radius 6371 km."""
    return F.expr(SPHERE.short_way(lat1, lon1, lat2, lon2))


def geodesic_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the WGS-84 geodesic distance between any two positions, accurate to about 0.1 mm."""
    return F.expr(geodesic(lat1, lon1, lat2, lon2))


def geodesic(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for ``geodesic_m``. Nearby pairs, the vast majority, use a closed-form formula."""
    is_nearby = f"abs({lat1} - {lat2}) + abs({lon1} - {lon2}) <= {_NEARBY_DEGREES}D"
    short_range_sql = WGS84.short_way(lat1, lon1, lat2, lon2)
    long_range_sql = _long_geodesic_sql(lat1, lon1, lat2, lon2)
    return f"CASE {is_nearby} WHEN true THEN {short_range_sql} WHEN false THEN {long_range_sql} END"


def _let(name: str, fields: dict[str, str], body: str) -> str:
    """Return SQL that computes ``fields`` once and binds them to struct ``name`` in ``body``."""
    struct = ", ".join(f"'{field}', {value}" for field, value in fields.items())
    return f"transform(array(named_struct({struct})), {name} -> {body})[0]"


def _long_geodesic_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the geodesic distance, solving iteratively for the initial bearing.

    The geodesic starts at the endpoint nearer a pole, reflected into the southern hemisphere, where
    the longitude reached increases monotonically with the bearing (Karney, "Algorithms for
    geodesics", 2013). Most pairs need three refinements of the spherical bearing. This iteration
    diverges for near-antipodal points, which use bisection instead. The longitude residual is
    projected onto the geodesic and added, making the distance error quadratic in the bearing error.
    """

    def reduced_latitude(degrees: str) -> str:
        return f"atan2({1 - FLATTENING}D * sin(radians({degrees})), cos(radians({degrees})))"

    def spherical_bearing(longitude: str) -> str:
        north_component = f"cos(e.south) * sin(e.goal) + sin(e.south) * cos(e.goal) * cos({longitude})"
        return f"atan2(cos(e.goal) * abs(sin({longitude})), {north_component})"

    endpoints = {
        "south": reduced_latitude(f"greatest(abs({lat1}), abs({lat2}))"),
        "goal": reduced_latitude(
            f"-sign({lat1}) * sign({lat2}) * least(abs({lat1}), abs({lat2}))"
        ),
        "east": f"radians(least(abs({lon2} - {lon1}), 360 - abs({lon2} - {lon1})))",
    }
    is_near_antipodal = (
        "cos(e.south) * cos(e.goal) * cos(e.east) - sin(e.south) * sin(e.goal)"
        f" < {math.cos(math.radians(_NEAR_ANTIPODAL_DEGREES))}D"
    )
    lon_residual = "(e.east - (t.swept - l.lag))"
    next_bearing = _trace_geodesic_sql(
        "bearing",
        f"IF(o.bisect, bearing + IF({lon_residual} < 0, -1, 1) * pi() / pow(2, step + 1),"
        f" {spherical_bearing('e.east + l.lag')})",
    )
    length = _trace_geodesic_sql(
        "bearing",
        f"{_arc_length_sql()} + {EQUATORIAL_RADIUS_M}D * d.tilt * {lon_residual}",
    )
    solver_sql = (
        f"aggregate(sequence(1, IF(o.bisect, {_BISECTION_STEPS}, {_REFINEMENT_STEPS})),"
        f" IF(o.bisect, pi() / 2, {spherical_bearing('e.east')}),"
        f" (bearing, step) -> {next_bearing}, bearing -> {length})"
    )
    distance_m = _let(
        "e", endpoints, _let("o", {"bisect": is_near_antipodal}, solver_sql)
    )
    return _let("way", {"m": distance_m}, f"IF(way.m < {RESOLUTION_M}D, 0D, way.m)")


def _trace_geodesic_sql(bearing: str, body: str) -> str:
    """Return SQL that traces the geodesic with initial ``bearing`` to the target latitude.

    ``body`` can reference these auxiliary-sphere terms: ``d.tilt`` (sine of the equatorial
    bearing), ``t.arc`` (arc length), ``t.swept`` (longitude difference), and ``l.lag``, the
    correction subtracted to get the longitude difference on the ellipsoid (Vincenty's series, 1975).
    """
    start_north_component = f"cos({bearing}) * cos(e.south)"
    bearing_terms = {
        "tilt": f"sin({bearing}) * cos(e.south)",
        "leaving": start_north_component,
        "arriving": f"sqrt(pow({start_north_component}, 2) + abs(sin(e.south - e.goal) * sin(e.south + e.goal)))",
    }
    arc_to_equator = "atan2(sin(e.south), d.leaving)"
    arc_from_equator = "atan2(sin(e.goal), d.arriving)"
    cos_sq_alpha = "(1 - d.tilt * d.tilt)"
    arc_terms = {
        "arc": f"{arc_to_equator} + {arc_from_equator}",
        "middle": f"cos({arc_from_equator} - {arc_to_equator})",
        "swept": (
            "atan2(d.tilt * sin(e.south), d.leaving) + atan2(d.tilt * sin(e.goal), d.arriving)"
        ),
        "c": f"{FLATTENING / 16}D * {cos_sq_alpha} * (4 + {FLATTENING}D * (4 - 3 * {cos_sq_alpha}))",
    }
    lon_correction = (
        f"(1 - t.c) * {FLATTENING}D * d.tilt * (t.arc + t.c * sin(t.arc)"
        " * (t.middle + t.c * cos(t.arc) * (2 * t.middle * t.middle - 1)))"
    )
    return _let(
        "d",
        bearing_terms,
        _let("t", arc_terms, _let("l", {"lag": lon_correction}, body)),
    )


def _arc_length_sql() -> str:
    """Return SQL for the ellipsoidal length of a ``_trace_geodesic_sql`` arc (Helmert's series)."""
    scale_factor = f"sqrt(1 + {_SECOND_ECCENTRICITY_SQUARED}D * (1 - d.tilt * d.tilt))"
    coefficients = {
        "a": "(1 + h.k * h.k / 4) / (1 - h.k)",
        "b": "h.k * (1 - 3 * h.k * h.k / 8)",
    }
    arc_correction = (
        "s.b * sin(t.arc) * (t.middle + s.b / 4 * (cos(t.arc) * (2 * pow(t.middle, 2) - 1)"
        " - s.b / 6 * t.middle * (4 * pow(sin(t.arc), 2) - 3) * (4 * pow(t.middle, 2) - 3)))"
    )
    length = f"{_POLAR_RADIUS_M}D * s.a * (t.arc - {arc_correction})"
    return _let(
        "h", {"k": f"1 - 2 / ({scale_factor} + 1)"}, _let("s", coefficients, length)
    )
