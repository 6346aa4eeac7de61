-- uses: silver_signal_metrics, sessions_by_generation
WITH coverage AS (
    SELECT locality AS location, network_type_clean AS generation,
        count(*) FILTER (signal_category = 'Poor') / count(*) AS poor_share,
        10 * count(*) FILTER (signal_category = 'Poor') > 3 * count(*) AS is_poor,
        NOT is_poor AND 2 * count(*) FILTER (signal_category = 'Excellent') > count(*) AS is_excellent
    FROM silver_signal_metrics
    GROUP BY locality, network_type_clean
), service AS (
    SELECT location, generation, count(*) AS sessions, count(*) FILTER (dropped_connection) AS dropped
    FROM sessions_by_generation
    GROUP BY ALL
)
SELECT generation, count(*) AS locations,
    count(*) FILTER (is_poor) AS poor_locations,
    count(*) FILTER (is_excellent) AS excellent_locations,
    100 * sum(dropped) FILTER (is_poor) / sum(sessions) FILTER (is_poor) AS poor_drop_rate_pct,
    100 * sum(dropped) FILTER (is_excellent) / sum(sessions) FILTER (is_excellent) AS excellent_drop_rate_pct,
    poor_drop_rate_pct / nullif(excellent_drop_rate_pct, 0) AS drop_ratio,
    if(count(DISTINCT poor_share) > 1 AND count(DISTINCT dropped / sessions) > 1,
       corr(poor_share, dropped / sessions), NULL) AS correlation
FROM coverage JOIN service USING (location, generation)
GROUP BY generation
