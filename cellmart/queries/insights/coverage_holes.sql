-- uses: silver_signal_metrics
WITH RECURSIVE weak AS (
    SELECT floor(latitude * 128)::INT AS tile_y, floor(longitude * 128)::INT AS tile_x,
        count(*) AS readings, count(*) FILTER (signal_category = 'Poor') AS poor_readings
    FROM silver_signal_metrics
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    GROUP BY ALL
    HAVING 10 * poor_readings > 3 * readings
), neighbours AS (
    SELECT tile_y, tile_x, tile_y + step // 3 - 1 AS near_y, tile_x + step % 3 - 1 AS near_x
    FROM (SELECT *, unnest(range(9)) AS step FROM weak)
), reached AS (
    SELECT tile_y, tile_x, [tile_y, tile_x] AS origin FROM weak
    UNION
    SELECT n.tile_y, n.tile_x, origin FROM reached r JOIN neighbours n ON n.near_y = r.tile_y AND n.near_x = r.tile_x
)
SELECT tile_y, tile_x, readings, poor_readings, hole[1] AS hole_y, hole[2] AS hole_x,
    count(*) OVER (PARTITION BY hole) AS hole_tiles
FROM weak JOIN (SELECT tile_y, tile_x, min(origin) AS hole FROM reached GROUP BY ALL) USING (tile_y, tile_x)
