-- uses: dim_time, fact_network_performance_without_keys, fact_signal_metrics_without_keys
WITH facts AS (
    SELECT time_key, 'session' AS kind FROM fact_network_performance_without_keys
    UNION ALL SELECT time_key, 'reading' FROM fact_signal_metrics_without_keys
)
SELECT dim_time.*, count(*) FILTER (kind = 'session') AS sessions, count(*) FILTER (kind = 'reading') AS readings
FROM dim_time LEFT JOIN facts ON facts.time_key = dim_time.time_key
WHERE date_actual IN (SELECT date_actual + unnest([-1, 0, 1]) FROM dim_time SEMI JOIN facts USING (time_key))
GROUP BY ALL
ORDER BY dim_time.time_key
