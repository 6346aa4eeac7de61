-- uses: gold_network_kpis
SELECT
    location, network_type, carrier,
    round(avg(network_health_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_health_score,
    round(avg(avg_network_quality_index)::DECIMAL(38, 9), 2)::DOUBLE AS avg_nqi,
    round(avg(avg_download_mbps)::DECIMAL(38, 9), 2)::DOUBLE AS avg_download,
    round(avg(avg_latency_ms)::DECIMAL(38, 9), 2)::DOUBLE AS avg_latency,
    round(avg(dropped_connection_rate_pct)::DECIMAL(38, 9), 2)::DOUBLE AS avg_drop_rate
FROM gold_network_kpis
GROUP BY ALL
ORDER BY avg_health_score DESC NULLS LAST, location NULLS FIRST, network_type NULLS FIRST, carrier NULLS FIRST
LIMIT 20
