-- uses: sessions_by_generation
WITH levels AS (
    SELECT generation, congestion_level, count(*) AS sessions, avg(latency_ms) AS avg_latency_ms,
        avg(jitter_ms) AS avg_jitter_ms, 100 * count(*) FILTER (dropped_connection) / count(*) AS drop_rate_pct
    FROM sessions_by_generation
    GROUP BY ALL
)
SELECT l.*, l.avg_latency_ms / low.avg_latency_ms AS latency_vs_low
FROM levels l
LEFT JOIN levels low ON low.generation IS NOT DISTINCT FROM l.generation AND low.congestion_level = 'Low'
