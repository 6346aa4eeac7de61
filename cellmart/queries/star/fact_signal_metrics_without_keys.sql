-- uses: silver_signal_metrics
SELECT event_timestamp, locality,
    replace(event_date, '-', '')::BIGINT * 100 + event_hour AS time_key,
    city, network_type_clean AS network_type, signal_strength_dbm, signal_quality_pct, throughput_mbps, latency_ms,
    signal_score, signal_category, bb60c_dbm, srsran_dbm, bladerfxa9_dbm
FROM silver_signal_metrics
LEFT JOIN (SELECT DISTINCT ON (location) location, city FROM cell_sites ORDER BY cell_id) ON location = locality
WHERE event_year BETWEEN 2023 AND 2026
