-- uses: gold_signal_quality
SELECT
    CASE WHEN avg_signal_strength_dbm >= -80 THEN 'Excellent (>-80dBm)'
         WHEN avg_signal_strength_dbm >= -90 THEN 'Good (-80 to -90dBm)'
         WHEN avg_signal_strength_dbm >= -100 THEN 'Fair (-90 to -100dBm)'
         ELSE 'Poor (<-100dBm)' END AS signal_category,
    round(avg(avg_throughput_mbps)::DECIMAL(38, 9), 2)::DOUBLE AS avg_throughput_mbps,
    round(avg(avg_latency_ms)::DECIMAL(38, 9), 2)::DOUBLE AS avg_latency_ms,
    count(*) AS location_count,
    sum(measurement_count)::BIGINT AS total_samples
FROM gold_signal_quality
GROUP BY ALL
