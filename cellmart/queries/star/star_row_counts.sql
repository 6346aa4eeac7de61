-- uses: dim_time, dim_customer_without_keys, fact_network_performance_without_keys, fact_signal_metrics_without_keys, fact_customer_usage_without_keys
WITH linked_cells AS (
    SELECT location, generation, carrier, band
    FROM sessions_by_generation
    WHERE device_model IS NOT NULL AND event_date BETWEEN '2023-01-01' AND '2026-12-31'
    UNION SELECT locality, network_type, NULL, NULL FROM fact_signal_metrics_without_keys
), linked_hours AS (
    SELECT time_key FROM fact_network_performance_without_keys
    UNION SELECT time_key FROM fact_signal_metrics_without_keys
    UNION SELECT time_key FROM fact_customer_usage_without_keys
)
SELECT 'dim_time' AS table_name, count(*) AS row_count, (SELECT count(*) FROM linked_hours) AS linked_rows FROM dim_time
UNION ALL SELECT 'dim_network_cell', count(*), (SELECT count(*) FROM linked_cells) FROM dim_network_cell_without_keys
UNION ALL SELECT 'dim_device', count(*), (SELECT count(DISTINCT device_model) FROM fact_network_performance_without_keys)
FROM dim_device_without_keys
UNION ALL SELECT 'dim_customer', count(*),
    (SELECT count(DISTINCT (customer_id, scd_start_date)) FROM fact_customer_usage_without_keys)
FROM dim_customer_without_keys
UNION ALL SELECT 'fact_network_performance', count(*), count(*) FROM fact_network_performance_without_keys
UNION ALL SELECT 'fact_signal_metrics', count(*), count(*) FROM fact_signal_metrics_without_keys
UNION ALL SELECT 'fact_customer_usage', count(*), count(*) FROM fact_customer_usage_without_keys
