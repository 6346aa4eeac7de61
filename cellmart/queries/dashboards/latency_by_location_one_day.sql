-- uses: gold_network_kpis
SELECT
    location,
    avg(avg_latency_ms) AS avg_latency_ms
FROM gold_network_kpis
WHERE event_date = '2025-05-28' AND network_type = '5G'
GROUP BY ALL
