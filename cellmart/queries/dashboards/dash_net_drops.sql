-- uses: gold_network_kpis
SELECT
    location, network_type, carrier,
    round(avg(dropped_connection_rate_pct)::DECIMAL(38, 9), 2)::DOUBLE AS avg_drop_rate_pct,
    sum(dropped_connections)::BIGINT AS total_drops,
    sum(total_sessions)::BIGINT AS total_sessions,
    round(avg(avg_jitter_ms)::DECIMAL(38, 9), 2)::DOUBLE AS avg_jitter_ms
FROM gold_network_kpis
WHERE event_date >= '2025-04-28'
GROUP BY ALL
