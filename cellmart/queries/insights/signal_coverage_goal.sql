-- uses: silver_signal_metrics
SELECT
    locality, network_type_clean AS generation,
    count(*) AS readings,
    count(*) FILTER (signal_strength_dbm >= -90) AS acceptable_readings,
    100 * acceptable_readings / readings AS pct_acceptable,
    5 * acceptable_readings > 4 * readings AS meets_goal,
    if(meets_goal, 0, 4 * readings // 5 + 1 - acceptable_readings) AS readings_short
FROM silver_signal_metrics
GROUP BY locality, network_type_clean
