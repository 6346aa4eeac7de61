-- uses: gold_network_kpis
SELECT
    event_date, event_hour,
    printf('%s %02d:00', event_date, event_hour) AS datetime_label,
    location, network_type, carrier, avg_latency_ms, p95_latency_ms, p99_latency_ms
FROM gold_network_kpis
WHERE event_date >= '2025-04-28'
