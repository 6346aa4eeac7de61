-- uses: silver_signal_metrics
SELECT
    event_date, event_hour, locality, network_type_clean,
    round(avg(signal_strength_dbm)::DECIMAL(38, 9), 2)::DOUBLE AS avg_signal_strength_dbm,
    round(max(signal_strength_dbm)::DECIMAL(38, 9), 2)::DOUBLE AS max_signal_strength_dbm,
    round(min(signal_strength_dbm)::DECIMAL(38, 9), 2)::DOUBLE AS min_signal_strength_dbm,
    round(avg(signal_quality_pct)::DECIMAL(38, 9), 2)::DOUBLE AS avg_signal_quality_pct,
    round(avg(throughput_mbps)::DECIMAL(38, 9), 2)::DOUBLE AS avg_throughput_mbps,
    round(avg(latency_ms)::DECIMAL(38, 9), 2)::DOUBLE AS avg_latency_ms,
    round(avg(signal_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_signal_score,
    count(*) AS measurement_count,
    round((100 * count(*) FILTER (signal_category = 'Excellent') / count(*))::DECIMAL(38, 9), 2)::DOUBLE AS pct_excellent_signal,
    round((100 * count(*) FILTER (signal_category = 'Good') / count(*))::DECIMAL(38, 9), 2)::DOUBLE AS pct_good_signal,
    round((100 * count(*) FILTER (signal_category = 'Fair') / count(*))::DECIMAL(38, 9), 2)::DOUBLE AS pct_fair_signal,
    round((100 * count(*) FILTER (signal_category = 'Poor') / count(*))::DECIMAL(38, 9), 2)::DOUBLE AS pct_poor_signal,
    round(avg(bb60c_dbm)::DECIMAL(38, 9), 2)::DOUBLE AS avg_bb60c_dbm,
    round(avg(srsran_dbm)::DECIMAL(38, 9), 2)::DOUBLE AS avg_srsran_dbm,
    round(avg(bladerfxa9_dbm)::DECIMAL(38, 9), 2)::DOUBLE AS avg_bladerfxa9_dbm
FROM silver_signal_metrics
GROUP BY ALL
