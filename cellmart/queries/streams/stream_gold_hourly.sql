-- uses: stream_dedup_events
SELECT
    to_timestamp(floor(epoch(event_timestamp) / 3600) * 3600) AS hour_start, location, network_type, carrier,
    count(*) AS total_sessions,
    count(*) FILTER (dropped_connection) AS dropped_connections,
    round((100 * count(*) FILTER (dropped_connection) / count(*))::DECIMAL(38, 9), 2)::DOUBLE AS dropped_connection_rate_pct,
    round((100 * count(*) FILTER (vonr_enabled) / count(*))::DECIMAL(38, 9), 2)::DOUBLE AS vonr_penetration_pct,
    round(avg(download_mbps)::DECIMAL(38, 9), 2)::DOUBLE AS avg_download_mbps,
    round(max(download_mbps)::DECIMAL(38, 9), 2)::DOUBLE AS max_download_mbps,
    round(avg(latency_ms)::DECIMAL(38, 9), 2)::DOUBLE AS avg_latency_ms,
    round(sum(data_usage_mb)::DECIMAL(38, 9), 2)::DOUBLE AS total_data_usage_mb
FROM stream_dedup_events
GROUP BY ALL
