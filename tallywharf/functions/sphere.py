"""Great-circle geometry as Spark SQL expressions, which compile into the surrounding stage.

Coordinates are in degrees. An edge is the shorter arc between its endpoints and must not cross the antimeridian.
"""

from __future__ import annotations

from typing import NamedTuple

_EPSILON = 1e-14


class Point(NamedTuple):
    """SQL expressions for a point's coordinates."""

    lon: str
    lat: str


class Box(NamedTuple):
    """SQL expressions for a bounding box."""

    min_lon: str
    min_lat: str
    max_lon: str
    max_lat: str

    @classmethod
    def named(cls, prefix: str) -> Box:
        """Build a box from the columns ``<prefix>min_lon``, ``<prefix>min_lat`` and so on."""
        return cls(*(prefix + name for name in cls._fields))

    def with_bulge(self) -> Box:
        """Return the box expanded to contain every arc between two of its points.

        An arc of width w extends poleward of its endpoints by at most asin(tan^2(w/4)), which is bounded by w^2/360.
        """
        padding = f"({self.max_lon} - {self.min_lon}) * ({self.max_lon} - {self.min_lon}) / 360"
        return self._replace(
            min_lat=f"({self.min_lat} - {padding})",
            max_lat=f"({self.max_lat} + {padding})",
        )

    def meets(self, other: Box) -> str:
        """Check whether the two boxes intersect, including at their boundaries."""
        return (
            f"{self.min_lon} <= {other.max_lon} AND {other.min_lon} <= {self.max_lon} AND "
            f"{self.min_lat} <= {other.max_lat} AND {other.min_lat} <= {self.max_lat}"
        )


class Edge(NamedTuple):
    """A great-circle arc between two points."""

    start: Point
    end: Point

    def box(self) -> Box:
        """Return a bounding box that contains the whole arc."""
        lons = f"{self.start.lon}, {self.end.lon}"
        lats = f"{self.start.lat}, {self.end.lat}"
        return Box(
            f"least({lons})", f"least({lats})", f"greatest({lons})", f"greatest({lats})"
        ).with_bulge()

    def point_at(self, fraction: str) -> Point:
        """Interpolate a point at ``fraction`` along the chord and project it onto the arc."""

        def interpolate(template: str) -> str:
            a, b = (
                template.format(
                    lon=f"radians({point.lon})", lat=f"radians({point.lat})"
                )
                for point in self
            )
            return f"((1 - {fraction}) * {a} + {fraction} * {b})"

        x, y, z = map(
            interpolate,
            ("cos({lat}) * cos({lon})", "cos({lat}) * sin({lon})", "sin({lat})"),
        )
        return Point(
            f"degrees(atan2({y}, {x}))", f"degrees(atan2({z}, hypot({x}, {y})))"
        )

    def side_of(self, point: Point) -> str:
        """Return the point's orientation: positive if left of the edge's great circle, negative if right.

        This is the determinant of the three points' vectors, expressed in longitude differences so that it stays
        accurate for very short edges and is exactly zero along a meridian or the equator.
        """
        a, b, c = self.start, self.end, point
        rotations = ((a, b, c), (b, c, a), (c, a, b))
        return (
            "("
            + " + ".join(
                f"tan(radians({p.lat})) * sin(radians({r.lon} - {q.lon}))"
                for p, q, r in rotations
            )
            + ")"
        )

    def passes_by(self, box: Box) -> str:
        """Build a predicate that holds only if the great circle misses all geometry bounded by a ``with_bulge`` box."""
        corners = (
            Point(lon, lat)
            for lon in (box.min_lon, box.max_lon)
            for lat in (box.min_lat, box.max_lat)
        )
        orientations = ", ".join(map(self.side_of, corners))
        is_convex = f"{box.min_lat} > -90 AND {box.max_lat} < 90"
        return f"(least({orientations}) > {_EPSILON} OR greatest({orientations}) < -{_EPSILON}) AND {is_convex}"

    def sides_with(self, other: Edge) -> list[str]:
        """Return four orientations. Edges with intersecting boxes intersect exactly when no two have opposite signs.

        Each edge must straddle the other's great circle, in the one sign pattern that excludes the antipodal crossing.
        """
        (a, b), (c, d) = self, other
        return [
            f"-{self.side_of(c)}",
            self.side_of(d),
            other.side_of(a),
            f"-{other.side_of(b)}",
        ]

    def shares_vertex(self, other: Edge) -> str:
        """Check whether the two edges share an endpoint, using exact equality."""
        return " OR ".join(
            f"{p.lon} = {q.lon} AND {p.lat} = {q.lat}" for p in self for q in other
        )

    def spans(self, lon: str) -> str:
        """Check whether the edge crosses a meridian. The interval is half-open, so a ring's crossing count is even."""
        return f"({self.start.lon} <= {lon}) <> ({self.end.lon} <= {lon})"

    def tan_latitude_at(self, lon: str) -> str:
        """Return the tangent of the latitude at which the edge crosses a meridian that it spans."""
        a, b = self
        a_term = f"tan(radians({a.lat})) * sin(radians({b.lon} - {lon}))"
        b_term = f"tan(radians({b.lat})) * sin(radians({lon} - {a.lon}))"
        return f"try_divide({a_term} + {b_term}, sin(radians({b.lon} - {a.lon})))"
