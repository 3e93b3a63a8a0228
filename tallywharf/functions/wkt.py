"""Convert between arrays of ``lon``/``lat`` structs and well-known text (WKT) such as ``LINESTRING(0 51,1 52)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINESTRING_PATTERN = r"(?i)\A *LINESTRING *\(([-+.,e\d ]*)\) *\z"


def format_points(vertices: str, decimals: int | None) -> Column:
    """Format vertices as ``lon lat,lon lat`` with exactly ``decimals`` places (HALF_UP), or unrounded if ``None``."""

    def round_coord(coordinate: Column) -> Column:
        return (
            coordinate
            if decimals is None
            else coordinate.cast(f"decimal({decimals + 3},{decimals})")
        )

    return F.array_join(
        F.transform(
            vertices, lambda p: F.concat_ws(" ", round_coord(p.lon), round_coord(p.lat))
        ),
        ",",
    )


def as_linestring(points: Column) -> Column:
    """Wrap formatted points in a WKT ``LINESTRING``."""
    return F.concat(F.lit("LINESTRING("), points, F.lit(")"))


def parse_linestring(text: str) -> Column:
    """Parse a ``LINESTRING`` into vertices, ignoring case and spacing. Null unless it has 2+ points, all in range."""

    def parse_point(point_text: Column) -> Column:
        lon = F.substring_index(F.trim(point_text), " ", 1)
        lat = F.substr(F.trim(point_text), F.length(lon) + 1)
        return F.struct(
            lon.try_cast("double").alias("lon"), lat.try_cast("double").alias("lat")
        )

    def is_valid_line(points: Column) -> Column:
        return (F.size(points) > 1) & F.forall(
            points, lambda p: (F.abs(p.lon) <= 180) & (F.abs(p.lat) <= 90)
        )

    coords_text = F.regexp_extract(
        F.regexp_replace(text, r"[\t\r\n]", " "), _LINESTRING_PATTERN, 1
    )
    points = F.transform(F.split(coords_text, ","), parse_point)
    # Filtering a one-element array validates the points without parsing them a second time.
    return F.get(F.filter(F.array(points), is_valid_line), 0)
