-- uses: gold_signal_quality
SELECT
    round(avg(avg_signal_strength_dbm)::DECIMAL(38, 9), 1)::DOUBLE AS fleet_avg_signal_dbm,
    round(avg(avg_signal_score)::DECIMAL(38, 9), 1)::DOUBLE AS fleet_avg_signal_score,
    round(avg(pct_excellent_signal + pct_good_signal)::DECIMAL(38, 9), 1)::DOUBLE AS pct_good_or_better,
    round(avg(pct_poor_signal)::DECIMAL(38, 9), 2)::DOUBLE AS pct_poor_signal,
    sum(measurement_count)::BIGINT AS total_measurements,
    count(DISTINCT locality) AS unique_locations
FROM gold_signal_quality
