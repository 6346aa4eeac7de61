-- uses: sessions_by_generation
SELECT
    event_date, carrier,
    count(*) AS sessions_5g,
    count(*) FILTER (vonr_enabled_bool) AS vonr_sessions,
    100 * count(*) FILTER (vonr_enabled_bool) / count(*) AS vonr_penetration_pct
FROM sessions_by_generation
WHERE generation = '5G'
GROUP BY ALL
