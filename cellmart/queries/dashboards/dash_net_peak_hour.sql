-- uses: gold_network_kpis
SELECT
    event_hour AS hour_of_day,
    round(avg(avg_latency_ms)::DECIMAL(38, 9), 2)::DOUBLE AS avg_latency_ms,
    round(avg(avg_download_mbps)::DECIMAL(38, 9), 2)::DOUBLE AS avg_download_mbps,
    round(avg(dropped_connection_rate_pct)::DECIMAL(38, 9), 2)::DOUBLE AS avg_drop_rate,
    sum(total_sessions)::BIGINT AS total_sessions,
    round(avg(avg_network_quality_index)::DECIMAL(38, 9), 2)::DOUBLE AS avg_nqi
FROM gold_network_kpis
GROUP BY ALL
