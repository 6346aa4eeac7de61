-- uses: silver_network_performance
WITH parts AS (
    SELECT
        CASE WHEN event_hour BETWEEN 6 AND 11 THEN 'morning' WHEN event_hour BETWEEN 12 AND 16 THEN 'afternoon'
             WHEN event_hour BETWEEN 17 AND 20 THEN 'evening_peak' ELSE 'night' END AS daypart,
        count(*) AS sessions, avg(latency_ms) AS avg_latency_ms, avg(network_quality_index) AS avg_nqi,
        100 * count(*) FILTER (dropped_connection) / count(*) AS drop_rate_pct
    FROM silver_network_performance
    GROUP BY ALL
)
SELECT *,
    avg_latency_ms / (SELECT avg_latency_ms FROM parts WHERE daypart = 'night') AS latency_vs_night,
    drop_rate_pct / (SELECT nullif(drop_rate_pct, 0) FROM parts WHERE daypart = 'morning') AS drops_vs_morning
FROM parts
