-- uses: silver_network_performance, stream_silver
SELECT strftime(timezone('UTC', event_timestamp), '%Y-%m-%d') AS event_date, nullif(network_type, '') AS network_type,
    count(*) FILTER (event_id IS NULL) AS batch_sessions, count(event_id) AS stream_sessions,
    count(*) FILTER (dropped_connection) AS dropped_connections,
    avg(latency_ms) AS avg_latency_ms, avg(download_mbps) AS avg_download_mbps
FROM (FROM silver_network_performance UNION ALL BY NAME FROM stream_silver)
GROUP BY 1, 2
