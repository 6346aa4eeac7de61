-- uses: silver_network_performance
WITH counted AS (
    SELECT location, carrier, count(*) AS n, count(*) FILTER (dropped_connection) AS dropped
    FROM silver_network_performance
    GROUP BY ALL
)
SELECT
    location, carrier, n AS sessions, dropped AS dropped_connections, 100 * p AS drop_rate_pct,
    CASE WHEN 50 * dropped < n THEN 'excellent' WHEN 20 * dropped <= n THEN 'acceptable' ELSE 'poor' END AS grade,
    if(dropped = 0, 0, 100 * (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n))
        AS at_least_pct,
    at_least_pct > 5 AS surely_poor
FROM (SELECT *, dropped / n AS p, 1.96::DOUBLE AS z FROM counted)
