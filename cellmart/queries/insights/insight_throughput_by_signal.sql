-- uses: silver_signal_metrics
SELECT signal_category, count(*) AS measurements, avg(throughput_mbps) AS avg_throughput_mbps,
    avg(latency_ms) AS avg_latency_ms,
    100 * avg_throughput_mbps / (
        SELECT nullif(avg(throughput_mbps), 0) FROM silver_signal_metrics WHERE signal_category = 'Excellent'
    ) AS pct_of_excellent,
    avg(throughput_mbps) FILTER (network_type_clean = '5G') AS throughput_5g_mbps,
    avg(throughput_mbps) FILTER (network_type_clean = '4G/LTE') AS throughput_4g_mbps,
    throughput_5g_mbps / nullif(throughput_4g_mbps, 0) AS gain_5g
FROM silver_signal_metrics
GROUP BY signal_category
