-- uses: gold_signal_quality
SELECT
    event_date, event_hour, locality AS location, network_type_clean AS network_type,
    pct_excellent_signal, pct_good_signal, pct_fair_signal, pct_poor_signal, avg_signal_score, measurement_count
FROM gold_signal_quality
