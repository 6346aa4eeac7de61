-- uses: sessions_by_generation, dim_network_cell_without_keys, dim_device_without_keys
SELECT event_timestamp, s.location, device_model,
    replace(event_date, '-', '')::BIGINT * 100 + event_hour AS time_key,
    cell_id, manufacturer, download_mbps, upload_mbps, latency_ms, jitter_ms, ping_ms, dropped_connection,
    handover_count, data_usage_mb, video_quality_score, signal_strength_dbm, congestion_level,
    vonr_enabled_bool AS vonr_enabled, network_quality_index, performance_tier
FROM sessions_by_generation s
JOIN dim_device_without_keys USING (device_model)
JOIN dim_network_cell_without_keys c ON c.location = s.location AND c.network_type IS NOT DISTINCT FROM s.generation
    AND c.carrier IS NOT DISTINCT FROM s.carrier AND c.band IS NOT DISTINCT FROM s.band
WHERE event_date BETWEEN '2023-01-01' AND '2026-12-31'
