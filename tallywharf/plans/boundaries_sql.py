"""DuckDB SQL equivalents of the boundary reports. Intersections are found by brute force using 3-D unit vectors."""

POINTS_CTE = """
    points AS (
        SELECT DISTINCT * FROM (
            SELECT 'region' AS layer, nation_or_region_name AS name, landmass, sequence_num,
                   longitude AS lon, latitude AS lat
            FROM region_points
            UNION ALL
            SELECT 'constituency', constituency_name, landmass, sequence_num, longitude, latitude
            FROM constituency_points)
        WHERE COLUMNS(*) IS NOT NULL),
    lines AS (
        SELECT layer, name, landmass, list(struct_pack(lon, lat) ORDER BY sequence_num, lon, lat) AS vertices,
               count(DISTINCT (lon, lat)) AS distinct_points,
               min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat
        FROM points GROUP BY layer, name, landmass),
    polygons AS (
        SELECT layer, name, landmass, vertices[1] <> vertices[-1] AS was_open,
               if(was_open, list_append(vertices, vertices[1]), vertices) AS ring, min_lon, min_lat, max_lon, max_lat
        FROM lines WHERE distinct_points >= 3)
"""

_VECTOR = """array_value(cos(radians({0}.lat)) * cos(radians({0}.lon)), cos(radians({0}.lat)) * sin(radians({0}.lon)),
                         sin(radians({0}.lat)))""".format

# The pairs CTE matches each polygon a with every constituency polygon b that it intersects.
INTERSECTING_PAIRS_CTE = f"""{POINTS_CTE},
    shapes AS MATERIALIZED (SELECT row_number() OVER () AS shape, * FROM polygons),
    edges AS MATERIALIZED (
        SELECT shape, p, q, least(p.lon, q.lon) AS west, greatest(p.lon, q.lon) AS east,
               {_VECTOR("p")} AS u, {_VECTOR("q")} AS v,
               array_cross_product(u, array_value(v[1] - u[1], v[2] - u[2], v[3] - u[3])) AS normal
        FROM (SELECT shape, unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q FROM shapes)),
    meeting AS (
        SELECT a.shape AS one, b.shape AS other FROM edges a JOIN edges b ON a.p = b.p
        UNION
        SELECT a.shape, b.shape FROM edges a JOIN edges b ON a.west <= b.east AND b.west <= a.east
        WHERE NOT (a.west = a.east AND b.west = b.east)
          AND array_inner_product(a.normal, b.u) * array_inner_product(a.normal, b.v) < 0
          AND array_inner_product(b.normal, a.u) * array_inner_product(b.normal, a.v) < 0
        UNION
        SELECT s.shape, e.shape FROM shapes s JOIN edges e ON e.west <= s.ring[1].lon AND s.ring[1].lon < e.east
        WHERE array_inner_product(e.normal, {_VECTOR("s.ring[1]")}) * e.normal[3] < 0
        GROUP BY ALL HAVING count(*) % 2 = 1),
    pairs AS (
        SELECT a.layer AS a_layer, a.name AS a_name, a.landmass AS a_landmass,
               b.name AS b_name, b.landmass AS b_landmass
        FROM (FROM meeting UNION SELECT other, one FROM meeting)
        JOIN shapes a ON a.shape = one JOIN shapes b ON b.shape = other AND b.layer = 'constituency')
"""

POINTS_TO_LINESTRINGS = f"""
    WITH {POINTS_CTE}
    SELECT layer, name, landmass, count(*) AS point_count,
           'LINESTRING(' || string_agg(lon::VARCHAR::DECIMAL(9, 6) || ' ' || lat::VARCHAR::DECIMAL(9, 6), ','
                                       ORDER BY sequence_num, lon, lat) || ')' AS wkt
    FROM points GROUP BY layer, name, landmass
"""

VALIDATE_BOUNDARY_RINGS = f"""
    WITH {POINTS_CTE},
    ties AS (SELECT layer, name, landmass, sequence_num FROM points GROUP BY ALL HAVING count(*) > 1)
    SELECT layer, name, landmass, len(vertices) AS point_count, distinct_points, count(sequence_num) AS tied_numbers,
           CASE WHEN distinct_points < 3 THEN 'too_short'
                WHEN vertices[1] = vertices[-1] THEN 'closed' ELSE 'open' END AS status
    FROM lines LEFT JOIN ties USING (layer, name, landmass) GROUP BY layer, name, landmass, vertices, distinct_points
"""

BUILD_CLOSED_POLYGONS = f"WITH {POINTS_CTE} FROM polygons"

INTERSECTING_LANDMASS_PAIRS = f"""
    WITH {INTERSECTING_PAIRS_CTE}
    SELECT a_name AS nation_or_region_name, a_landmass AS region_landmass,
           b_name AS constituency_name, b_landmass AS constituency_landmass
    FROM pairs WHERE a_layer = 'region'
"""

CONSTITUENCY_REGION_COVERAGE = f"""
    WITH {INTERSECTING_PAIRS_CTE}
    SELECT name AS constituency_name, count(DISTINCT a_name) AS region_count,
           coalesce(list(DISTINCT a_name ORDER BY a_name) FILTER (a_name IS NOT NULL), []) AS regions
    FROM shapes LEFT JOIN pairs ON a_layer = 'region' AND b_name = name WHERE layer = 'constituency' GROUP BY name
"""

CONSTITUENCY_NEIGHBOURS = f"""
    WITH {INTERSECTING_PAIRS_CTE}
    SELECT DISTINCT a_name AS constituency_a, b_name AS constituency_b
    FROM pairs WHERE a_layer = 'constituency' AND a_name < b_name
"""

CONNECTED_CONSTITUENCY_GROUPS = f"""
    WITH RECURSIVE {POINTS_CTE},
    links AS (
        SELECT DISTINCT a.name, b.name AS neighbour
        FROM points a JOIN points b USING (layer, lon, lat) WHERE layer = 'constituency'),
    reached(name, member) AS (
        SELECT name, name FROM links GROUP BY name HAVING name = min(neighbour)
        UNION
        SELECT neighbour, member FROM reached JOIN links USING (name))
    SELECT name AS constituency_name, min(member) AS group_name, count(*) OVER (PARTITION BY min(member)) AS group_size
    FROM reached GROUP BY name
"""
