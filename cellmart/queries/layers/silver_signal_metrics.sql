-- uses: judged_readings
SELECT
    timezone('UTC', utc_time) AS event_timestamp,
    strftime(utc_time, '%Y-%m-%d') AS event_date,
    hour(utc_time)::INT AS event_hour,
    month(utc_time)::INT AS event_month,
    year(utc_time)::INT AS event_year,
    locality, latitude, longitude, signal_strength_dbm, signal_quality_pct, throughput_mbps, latency_ms,
    network_type,
    CASE WHEN lower(network_type) IN ('5g', '5g nsa', '5g sa') THEN '5G'
         WHEN lower(network_type) IN ('4g', 'lte') THEN '4G/LTE'
         WHEN lower(network_type) = '3g' THEN '3G' ELSE network_type END AS network_type_clean,
    CASE WHEN signal_strength_dbm >= -80 THEN 'Excellent' WHEN signal_strength_dbm >= -90 THEN 'Good'
         WHEN signal_strength_dbm >= -100 THEN 'Fair' ELSE 'Poor' END AS signal_category,
    round((signal_strength_dbm + 140)::DECIMAL(38, 9), 2)::DOUBLE AS signal_score,
    bb60c_dbm, srsran_dbm, bladerfxa9_dbm
FROM judged_readings
WHERE is_valid AND place = 1
