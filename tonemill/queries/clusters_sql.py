"""DuckDB equivalents of the clustering queries expressible in SQL. The others are tested against brute force."""

_POINTS_CTE = """points AS (
    SELECT point_id, set_id, x::DOUBLE AS x, y::DOUBLE AS y FROM map_points WHERE x IS NOT NULL AND y IS NOT NULL)"""
_DISTANCE_SQL = "sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2)"

PAIR_DISTANCES = f"""WITH {_POINTS_CTE}
SELECT a.point_id AS point_a, b.point_id AS point_b, set_id, {_DISTANCE_SQL} AS distance
FROM points a JOIN points b USING (set_id) WHERE a.point_id < b.point_id"""

SINGLE_LINKAGE_HEIGHT_CUT = f"""WITH RECURSIVE {_POINTS_CTE},
hops AS MATERIALIZED (
    SELECT a.point_id, b.point_id AS neighbor
    FROM points a JOIN points b ON b.x BETWEEN a.x - 10 AND a.x + 10 WHERE {_DISTANCE_SQL} <= 10),
reached(point_id, origin) AS (
    SELECT point_id, point_id FROM hops GROUP BY point_id HAVING min(neighbor) = point_id
    UNION SELECT neighbor, origin FROM reached JOIN hops USING (point_id))
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT point_id, min(origin) AS cluster_id FROM reached GROUP BY point_id)"""
