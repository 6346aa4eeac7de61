-- uses: gold_network_kpis
SELECT
    event_date, network_type,
    round(avg(vonr_penetration_pct)::DECIMAL(38, 9), 2)::DOUBLE AS vonr_penetration_pct,
    sum(total_sessions)::BIGINT AS total_sessions
FROM gold_network_kpis
WHERE network_type IN ('5G', '5G NSA')
GROUP BY ALL
