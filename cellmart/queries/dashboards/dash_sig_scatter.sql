-- uses: gold_signal_quality
SELECT
    event_date, event_hour, locality AS location, network_type_clean AS network_type,
    avg_signal_strength_dbm AS signal_strength_dbm, avg_throughput_mbps AS throughput_mbps,
    avg_latency_ms, measurement_count,
    CASE WHEN avg_signal_strength_dbm >= -80 THEN 'Excellent' WHEN avg_signal_strength_dbm >= -90 THEN 'Good'
         WHEN avg_signal_strength_dbm >= -100 THEN 'Fair' ELSE 'Poor' END AS signal_category
FROM gold_signal_quality
