-- uses: gold_network_kpis
SELECT
    carrier, network_type,
    round(avg(avg_download_mbps)::DECIMAL(38, 9), 2)::DOUBLE AS avg_download_mbps,
    round(avg(avg_latency_ms)::DECIMAL(38, 9), 2)::DOUBLE AS avg_latency_ms,
    round(avg(dropped_connection_rate_pct)::DECIMAL(38, 9), 2)::DOUBLE AS avg_drop_rate_pct,
    round(avg(vonr_penetration_pct)::DECIMAL(38, 9), 2)::DOUBLE AS vonr_penetration_pct,
    round(avg(avg_video_quality_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_video_quality,
    sum(total_sessions)::BIGINT AS total_sessions
FROM gold_network_kpis
WHERE event_date >= '2025-04-28'
GROUP BY ALL
