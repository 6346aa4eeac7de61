-- Every raw reading, with whether it is complete and valid, and its place among the valid rows of its key.
WITH tidy AS (
    SELECT
        nullif(timestamp_raw, '') AS timestamp_raw,
        nullif(locality, '') AS locality,
        if(isfinite(latitude), latitude, NULL) AS latitude,
        if(isfinite(longitude), longitude, NULL) AS longitude,
        if(isfinite(signal_strength_dbm), signal_strength_dbm, NULL) AS signal_strength_dbm,
        if(isfinite(signal_quality_pct), signal_quality_pct, NULL) AS signal_quality_pct,
        if(isfinite(throughput_mbps), throughput_mbps, NULL) AS throughput_mbps,
        if(isfinite(latency_ms), latency_ms, NULL) AS latency_ms,
        nullif(network_type, '') AS network_type,
        if(isfinite(bb60c_dbm), bb60c_dbm, NULL) AS bb60c_dbm,
        if(isfinite(srsran_dbm), srsran_dbm, NULL) AS srsran_dbm,
        if(isfinite(bladerfxa9_dbm), bladerfxa9_dbm, NULL) AS bladerfxa9_dbm
    FROM signal_readings
)
SELECT *,
    if(regexp_full_match(timestamp_raw, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}'),
       try_cast(timestamp_raw AS TIMESTAMP), NULL) AS utc_time,
    utc_time IS NOT NULL AND locality IS NOT NULL AND signal_strength_dbm IS NOT NULL
        AND latency_ms IS NOT NULL AS complete,
    coalesce(complete AND signal_strength_dbm BETWEEN -140 AND -40 AND latency_ms > 0
        AND throughput_mbps >= 0, false) AS is_valid,
    row_number() OVER (PARTITION BY is_valid, utc_time, locality, signal_strength_dbm ORDER BY
        timestamp_raw NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
        signal_quality_pct NULLS FIRST, throughput_mbps NULLS FIRST, latency_ms NULLS FIRST,
        network_type NULLS FIRST, bb60c_dbm NULLS FIRST, srsran_dbm NULLS FIRST, bladerfxa9_dbm NULLS FIRST) AS place
FROM tidy
