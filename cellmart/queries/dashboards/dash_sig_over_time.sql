-- uses: gold_signal_quality
SELECT
    event_date, network_type_clean AS network_type,
    round(avg(avg_signal_strength_dbm)::DECIMAL(38, 9), 2)::DOUBLE AS avg_signal_dbm,
    round(avg(avg_signal_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_signal_score,
    round(avg(pct_excellent_signal + pct_good_signal)::DECIMAL(38, 9), 2)::DOUBLE AS pct_acceptable_signal,
    sum(measurement_count)::BIGINT AS total_measurements
FROM gold_signal_quality
GROUP BY ALL
