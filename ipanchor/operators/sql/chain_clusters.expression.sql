-- The rows of points(grp, link_m, latitude, longitude, ...) with their cluster: the smallest
-- position of the group that steps of at most link_m lead to.
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY grp) AS grp_no,
        row_number() OVER (ORDER BY grp, latitude, longitude) AS node
    FROM (SELECT DISTINCT grp, link_m, latitude, longitude FROM points)
), steps AS MATERIALIZED (
    SELECT src, dst FROM (
        SELECT a.node AS src, b.node AS dst, a.link_m,
            a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2
        FROM nodes a JOIN nodes b
            ON a.grp_no = b.grp_no AND abs(a.latitude - b.latitude) <= a.link_m / 111000
    ) WHERE $sphere_m <= link_m
), smallest(node, root) USING KEY (node) AS (
    SELECT src, min(dst) FROM steps GROUP BY src
    UNION ALL
    SELECT steps.dst, min(changed.root)
    FROM smallest changed JOIN steps ON steps.src = changed.node
    JOIN recurring.smallest known ON known.node = steps.dst
    WHERE changed.root < known.root GROUP BY steps.dst
)
SELECT points.*, {'latitude': roots.latitude, 'longitude': roots.longitude} AS cluster
FROM points JOIN nodes USING (grp, latitude, longitude) JOIN smallest USING (node)
JOIN nodes roots ON roots.node = smallest.root
