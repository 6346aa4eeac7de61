-- uses: judged_sessions
SELECT
    timezone('UTC', utc_time) AS event_timestamp,
    strftime(utc_time, '%Y-%m-%d') AS event_date,
    hour(utc_time)::INT AS event_hour,
    location, network_type, carrier, band, signal_strength_dbm, download_mbps, upload_mbps, latency_ms,
    jitter_ms, ping_ms,
    CASE WHEN regexp_full_match(dropped_connection, '(?i)\s*(true|t|yes|y|1)\s*') THEN true
         WHEN regexp_full_match(dropped_connection, '(?i)\s*(false|f|no|n|0)\s*') THEN false END AS dropped_connection,
    CASE WHEN regexp_full_match(vonr_enabled, '(?i)\s*(true|t|yes|y|1)\s*') THEN true
         WHEN regexp_full_match(vonr_enabled, '(?i)\s*(false|f|no|n|0)\s*') THEN false END AS vonr_enabled_bool,
    congestion_level, handover_count, battery_pct, temperature_c, connected_duration_min, data_usage_mb,
    video_quality_score,
    download_mbps + upload_mbps AS total_throughput_mbps,
    round(((100 - latency_ms) * 0.3 + download_mbps * 0.04 + (10 - jitter_ms) * 0.3)::DECIMAL(38, 9), 2)::DOUBLE
        AS network_quality_index,
    CASE WHEN download_mbps >= 500 THEN 'Ultra' WHEN download_mbps >= 100 THEN 'High'
         WHEN download_mbps >= 25 THEN 'Medium' ELSE 'Low' END AS performance_tier,
    device_model, nps_score, delivery
FROM judged_sessions
WHERE is_valid AND place = 1
