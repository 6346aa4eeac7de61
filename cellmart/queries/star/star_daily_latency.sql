-- uses: sessions_by_generation
SELECT
    event_date::DATE AS date_actual, generation AS network_type, carrier,
    round(avg(latency_ms)::DECIMAL(38, 9), 2)::DOUBLE AS avg_latency_ms,
    round(avg(download_mbps)::DECIMAL(38, 9), 2)::DOUBLE AS avg_download_mbps,
    count(*) AS session_count
FROM sessions_by_generation
WHERE device_model IS NOT NULL AND event_date LIKE '2025-%'
GROUP BY ALL
