-- uses: gold_network_kpis
SELECT
    location,
    avg(avg_latency_ms) AS avg_latency_ms
FROM gold_network_kpis
GROUP BY ALL
