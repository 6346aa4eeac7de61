-- uses: silver_network_performance
SELECT
    event_hour AS hour, dayname(event_date::DATE) AS day_name, event_hour BETWEEN 8 AND 22 AS is_peak_hour,
    round(avg(latency_ms)::DECIMAL(38, 9), 2)::DOUBLE AS avg_latency_ms,
    round(avg(download_mbps)::DECIMAL(38, 9), 2)::DOUBLE AS avg_download_mbps,
    round((100 * avg(dropped_connection::INT))::DECIMAL(38, 9), 2)::DOUBLE AS drop_rate_pct
FROM silver_network_performance
WHERE device_model IS NOT NULL AND event_date BETWEEN '2023-01-01' AND '2026-12-31'
GROUP BY ALL
