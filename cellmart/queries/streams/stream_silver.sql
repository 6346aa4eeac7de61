SELECT *,
    CASE WHEN signal_strength_dbm >= -80 THEN 'Excellent' WHEN signal_strength_dbm >= -90 THEN 'Good'
         WHEN signal_strength_dbm >= -100 THEN 'Fair' ELSE 'Poor' END AS signal_category,
    CASE WHEN download_mbps >= 500 THEN 'Ultra' WHEN download_mbps >= 100 THEN 'High'
         WHEN download_mbps >= 25 THEN 'Medium' ELSE 'Low' END AS performance_tier
FROM (
  SELECT * REPLACE (
    if(isfinite(signal_strength_dbm), signal_strength_dbm, NULL) AS signal_strength_dbm,
    if(isfinite(download_mbps), download_mbps, NULL) AS download_mbps,
    if(isfinite(upload_mbps), upload_mbps, NULL) AS upload_mbps,
    if(isfinite(latency_ms), latency_ms, NULL) AS latency_ms,
    if(isfinite(jitter_ms), jitter_ms, NULL) AS jitter_ms,
    if(isfinite(ping_ms), ping_ms, NULL) AS ping_ms,
    if(isfinite(battery_pct), battery_pct, NULL) AS battery_pct,
    if(isfinite(temperature_c), temperature_c, NULL) AS temperature_c,
    if(isfinite(connected_duration_min), connected_duration_min, NULL) AS connected_duration_min,
    if(isfinite(data_usage_mb), data_usage_mb, NULL) AS data_usage_mb)
  FROM network_events
)
WHERE latency_ms > 0 AND download_mbps > 0
