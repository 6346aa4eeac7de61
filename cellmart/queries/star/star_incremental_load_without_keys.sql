-- uses: silver_incremental_merge, dim_network_cell_without_keys, dim_device_without_keys
WITH sessions AS (
    SELECT * REPLACE (
        CASE WHEN upper(network_type) IN ('5G', '5G NSA', '5G SA') THEN '5G'
             WHEN upper(network_type) IN ('4G', 'LTE') THEN '4G/LTE'
             WHEN upper(network_type) = '3G' THEN '3G' ELSE network_type END AS network_type
    )
    FROM silver_incremental_merge
    WHERE device_model IS NOT NULL AND event_date BETWEEN '2023-01-01' AND '2026-12-31'
), masts AS (
    SELECT (location, network_type, carrier, band) AS cell, min(cell_id) AS cell_id FROM cell_sites GROUP BY ALL
), known AS (
    SELECT (location, network_type, carrier, band) AS cell FROM dim_network_cell_without_keys
)
SELECT event_timestamp, location, device_model, replace(event_date, '-', '')::BIGINT * 100 + event_hour AS time_key,
    network_type, carrier, band, cell_id, manufacturer, known.cell IS NULL AS new_cell,
    device_model NOT IN (SELECT device_model FROM dim_device_without_keys) AS new_device,
    download_mbps, latency_ms, dropped_connection
FROM sessions
LEFT JOIN device_catalog USING (device_model)
LEFT JOIN masts ON masts.cell IS NOT DISTINCT FROM (location, network_type, carrier, band)
LEFT JOIN known ON known.cell IS NOT DISTINCT FROM (location, network_type, carrier, band)
