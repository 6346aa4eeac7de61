-- uses: sessions_by_generation
WITH totals AS (
    SELECT location, generation, count(*) AS sessions, avg(download_mbps) AS avg_download_mbps,
        avg(latency_ms) AS avg_latency_ms, avg(network_quality_index) AS avg_nqi,
        100 * count(*) FILTER (dropped_connection) / count(*) AS drop_rate_pct
    FROM sessions_by_generation
    WHERE generation IN ('5G', '4G/LTE')
    GROUP BY generation, ROLLUP (location)
)
SELECT t.*,
    t.avg_download_mbps / base.avg_download_mbps AS download_ratio,
    t.avg_latency_ms / base.avg_latency_ms AS latency_ratio,
    t.drop_rate_pct / nullif(base.drop_rate_pct, 0) AS drop_ratio
FROM totals t
LEFT JOIN totals base
    ON base.location IS NOT DISTINCT FROM t.location AND t.generation = '5G' AND base.generation = '4G/LTE'
