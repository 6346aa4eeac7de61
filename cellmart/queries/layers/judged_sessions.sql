-- Every raw session of both deliveries, with whether it is complete and valid, and its place among
-- the valid rows of its delivery and key.
WITH tidy AS (
    SELECT
        delivery,
        nullif(timestamp_raw, '') AS timestamp_raw,
        nullif(location, '') AS location,
        if(isfinite(signal_strength_dbm), signal_strength_dbm, NULL) AS signal_strength_dbm,
        if(isfinite(download_mbps), download_mbps, NULL) AS download_mbps,
        if(isfinite(upload_mbps), upload_mbps, NULL) AS upload_mbps,
        if(isfinite(latency_ms), latency_ms, NULL) AS latency_ms,
        if(isfinite(jitter_ms), jitter_ms, NULL) AS jitter_ms,
        nullif(network_type, '') AS network_type,
        nullif(device_model, '') AS device_model,
        nullif(carrier, '') AS carrier,
        nullif(band, '') AS band,
        if(isfinite(battery_pct), battery_pct, NULL) AS battery_pct,
        if(isfinite(temperature_c), temperature_c, NULL) AS temperature_c,
        if(isfinite(connected_duration_min), connected_duration_min, NULL) AS connected_duration_min,
        handover_count,
        if(isfinite(data_usage_mb), data_usage_mb, NULL) AS data_usage_mb,
        video_quality_score,
        nullif(vonr_enabled, '') AS vonr_enabled,
        nullif(congestion_level, '') AS congestion_level,
        if(isfinite(ping_ms), ping_ms, NULL) AS ping_ms,
        nullif(dropped_connection, '') AS dropped_connection,
        if(isfinite(nps_score), nps_score, NULL) AS nps_score
    FROM (SELECT 1 AS delivery, *, NULL::DOUBLE AS nps_score FROM network_sessions
          UNION ALL SELECT 2, * FROM session_increments)
)
SELECT *,
    if(regexp_full_match(timestamp_raw, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}'),
       try_cast(timestamp_raw AS TIMESTAMP), NULL) AS utc_time,
    utc_time IS NOT NULL AND location IS NOT NULL AND download_mbps IS NOT NULL
        AND latency_ms IS NOT NULL AS complete,
    complete AND latency_ms > 0 AND download_mbps > 0 AS is_valid,
    row_number() OVER (PARTITION BY delivery, is_valid, utc_time, location, device_model ORDER BY
        timestamp_raw NULLS FIRST, signal_strength_dbm NULLS FIRST, download_mbps NULLS FIRST,
        upload_mbps NULLS FIRST, latency_ms NULLS FIRST, jitter_ms NULLS FIRST, network_type NULLS FIRST,
        carrier NULLS FIRST, band NULLS FIRST, battery_pct NULLS FIRST, temperature_c NULLS FIRST,
        connected_duration_min NULLS FIRST, handover_count NULLS FIRST, data_usage_mb NULLS FIRST,
        video_quality_score NULLS FIRST, vonr_enabled NULLS FIRST, congestion_level NULLS FIRST,
        ping_ms NULLS FIRST, dropped_connection NULLS FIRST, nps_score NULLS FIRST) AS place
FROM tidy
