-- uses: gold_signal_quality
SELECT
    event_date, event_hour, locality AS location, network_type_clean AS network_type,
    avg_signal_strength_dbm AS composite_signal, avg_bb60c_dbm, avg_srsran_dbm, avg_bladerfxa9_dbm,
    round(abs(avg_bb60c_dbm - avg_srsran_dbm)::DECIMAL(38, 9), 2)::DOUBLE AS delta_bb60c_srsran
FROM gold_signal_quality
WHERE avg_bb60c_dbm <> 0 AND avg_srsran_dbm <> 0
