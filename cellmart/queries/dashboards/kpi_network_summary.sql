-- uses: gold_network_kpis
SELECT
    round(avg(avg_download_mbps)::DECIMAL(38, 9), 1)::DOUBLE AS fleet_avg_download_mbps,
    round(avg(avg_latency_ms)::DECIMAL(38, 9), 1)::DOUBLE AS fleet_avg_latency_ms,
    round(avg(dropped_connection_rate_pct)::DECIMAL(38, 9), 2)::DOUBLE AS fleet_drop_rate_pct,
    round(avg(avg_network_quality_index)::DECIMAL(38, 9), 2)::DOUBLE AS fleet_avg_nqi,
    sum(total_sessions)::BIGINT AS total_sessions,
    count(DISTINCT location) AS locations_monitored,
    count(DISTINCT carrier) AS carriers_tracked
FROM gold_network_kpis
WHERE event_date >= '2025-04-28'
