-- uses: gold_network_kpis
SELECT
    event_date, network_type,
    round(avg(avg_download_mbps)::DECIMAL(38, 9), 2)::DOUBLE AS avg_download_mbps,
    round(avg(avg_upload_mbps)::DECIMAL(38, 9), 2)::DOUBLE AS avg_upload_mbps,
    max(max_download_mbps) AS peak_download_mbps,
    round(avg(total_data_usage_mb)::DECIMAL(38, 9), 2)::DOUBLE AS avg_total_data_mb
FROM gold_network_kpis
WHERE event_date >= '2025-04-28'
GROUP BY ALL
