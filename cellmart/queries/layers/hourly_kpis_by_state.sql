-- uses: silver_network_performance, silver_incremental_merge
-- The hourly KPIs before and after the second delivery. Percentiles are exact here, and so are
-- Spark's for groups of up to a few thousand sessions.
SELECT *,
    round(((100 - avg_latency_ms) * 0.25 + avg_download_mbps * 0.035 + (100 - 10 * dropped_connection_rate_pct) * 0.2
        + avg_network_quality_index * 0.2)::DECIMAL(38, 9), 2)::DOUBLE AS network_health_score
FROM (
  SELECT
    state, event_date, event_hour, location, network_type, carrier,
    round(avg(download_mbps)::DECIMAL(38, 9), 2)::DOUBLE AS avg_download_mbps,
    round(avg(upload_mbps)::DECIMAL(38, 9), 2)::DOUBLE AS avg_upload_mbps,
    round(max(download_mbps)::DECIMAL(38, 9), 2)::DOUBLE AS max_download_mbps,
    round(min(download_mbps)::DECIMAL(38, 9), 2)::DOUBLE AS min_download_mbps,
    round(stddev_samp(download_mbps)::DECIMAL(38, 11), 2)::DOUBLE AS stddev_download_mbps,
    round(avg(latency_ms)::DECIMAL(38, 9), 2)::DOUBLE AS avg_latency_ms,
    round((list_sort(list(latency_ms))[(50 * count(*) + 99) // 100])::DECIMAL(38, 9), 2)::DOUBLE AS p50_latency_ms,
    round((list_sort(list(latency_ms))[(95 * count(*) + 99) // 100])::DECIMAL(38, 9), 2)::DOUBLE AS p95_latency_ms,
    round((list_sort(list(latency_ms))[(99 * count(*) + 99) // 100])::DECIMAL(38, 9), 2)::DOUBLE AS p99_latency_ms,
    round(avg(jitter_ms)::DECIMAL(38, 9), 2)::DOUBLE AS avg_jitter_ms,
    count(*) AS total_sessions,
    count(*) FILTER (dropped_connection) AS dropped_connections,
    round((100 * count(*) FILTER (dropped_connection) / count(*))::DECIMAL(38, 9), 2)::DOUBLE AS dropped_connection_rate_pct,
    round(avg(data_usage_mb)::DECIMAL(38, 9), 2)::DOUBLE AS avg_data_usage_mb,
    round(sum(data_usage_mb)::DECIMAL(38, 9), 2)::DOUBLE AS total_data_usage_mb,
    round(avg(network_quality_index)::DECIMAL(38, 9), 2)::DOUBLE AS avg_network_quality_index,
    round(avg(video_quality_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_video_quality_score,
    round((100 * count(*) FILTER (vonr_enabled_bool) / count(*))::DECIMAL(38, 9), 2)::DOUBLE AS vonr_penetration_pct,
    count(DISTINCT device_model) AS unique_devices
  FROM (SELECT 'loaded' AS state, * FROM silver_network_performance
        UNION ALL SELECT 'merged', * FROM silver_incremental_merge)
  GROUP BY ALL
)
