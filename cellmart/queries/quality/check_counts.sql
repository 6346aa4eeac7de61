-- uses: silver_signal_metrics, silver_network_performance, silver_incremental_merge, silver_customer
-- An outcome is (check, column, pass rate from which it only warns, total, passed).
SELECT 'bronze_signal_metrics' AS table_name, unnest([
    ('not_null(timestamp_raw)', 'timestamp_raw', 99, count(*), count(nullif(timestamp_raw, ''))),
    ('not_null(locality)', 'locality', 99, count(*), count(nullif(locality, ''))),
    ('not_null(signal_strength_dbm)', 'signal_strength_dbm', 99, count(*), count(signal_strength_dbm)),
    ('not_null(latency_ms)', 'latency_ms', 99, count(*), count(latency_ms))
]) AS outcome FROM signal_readings
UNION ALL
SELECT 'bronze_5g_network' AS table_name, unnest([
    ('not_null(timestamp_raw)', 'timestamp_raw', 99, count(*), count(nullif(timestamp_raw, ''))),
    ('not_null(location)', 'location', 99, count(*), count(nullif(location, ''))),
    ('not_null(download_mbps)', 'download_mbps', 99, count(*), count(download_mbps)),
    ('not_null(latency_ms)', 'latency_ms', 99, count(*), count(latency_ms))
]) AS outcome FROM network_sessions
UNION ALL
SELECT 'bronze_customer_churn' AS table_name, unnest([
    ('not_null(customer_id)', 'customer_id', 99, count(*), count(nullif(customer_id, ''))),
    ('not_null(monthly_charges)', 'monthly_charges', 99, count(*), count(monthly_charges)),
    ('not_null(contract_type)', 'contract_type', 99, count(*), count(nullif(contract_type, '')))
]) AS outcome FROM subscribers
UNION ALL
SELECT 'silver_signal_metrics' AS table_name, unnest([
    ('not_null(locality)', 'locality', 99, count(*), count(locality)),
    ('not_null(event_timestamp)', 'event_timestamp', 99, count(*), count(event_timestamp)),
    ('not_null(signal_strength_dbm)', 'signal_strength_dbm', 99, count(*), count(signal_strength_dbm)),
    ('not_null(latency_ms)', 'latency_ms', 99, count(*), count(latency_ms)),
    ('range(signal_strength_dbm,[-140,-40])', 'signal_strength_dbm', 99, count(signal_strength_dbm),
        count(*) FILTER (signal_strength_dbm BETWEEN -140 AND -40)),
    ('positive(latency_ms)', 'latency_ms', 99, count(latency_ms), count(*) FILTER (latency_ms > 0)),
    ('positive(throughput_mbps)', 'throughput_mbps', 99, count(throughput_mbps),
        count(*) FILTER (throughput_mbps > 0)),
    ('accepted_values(signal_category)', 'signal_category', 95, count(signal_category),
        count(*) FILTER (signal_category IN ('Excellent', 'Good', 'Fair', 'Poor'))),
    ('no_duplicates(event_timestamp,locality)', '', 99, count(*), count(DISTINCT row(event_timestamp, locality)))
]) AS outcome FROM silver_signal_metrics
UNION ALL
SELECT 'silver_network_performance' AS table_name, unnest([
    ('not_null(location)', 'location', 99, count(*), count(location)),
    ('not_null(event_timestamp)', 'event_timestamp', 99, count(*), count(event_timestamp)),
    ('not_null(download_mbps)', 'download_mbps', 99, count(*), count(download_mbps)),
    ('not_null(latency_ms)', 'latency_ms', 99, count(*), count(latency_ms)),
    ('range(latency_ms,[0,2000])', 'latency_ms', 99, count(latency_ms),
        count(*) FILTER (latency_ms BETWEEN 0 AND 2000)),
    ('range(jitter_ms,[0,1000])', 'jitter_ms', 99, count(jitter_ms), count(*) FILTER (jitter_ms BETWEEN 0 AND 1000)),
    ('positive(download_mbps)', 'download_mbps', 99, count(download_mbps), count(*) FILTER (download_mbps > 0)),
    ('positive(upload_mbps)', 'upload_mbps', 99, count(upload_mbps), count(*) FILTER (upload_mbps > 0)),
    ('positive(latency_ms)', 'latency_ms', 99, count(latency_ms), count(*) FILTER (latency_ms > 0)),
    ('accepted_values(network_type)', 'network_type', 95, count(network_type),
        count(*) FILTER (network_type IN ('5G', '5G NSA', '5G SA', '4G', 'LTE', '3G'))),
    ('accepted_values(performance_tier)', 'performance_tier', 95, count(performance_tier),
        count(*) FILTER (performance_tier IN ('Ultra', 'High', 'Medium', 'Low'))),
    ('no_duplicates(event_timestamp,location,device_model)', '', 99, count(*),
        count(DISTINCT row(event_timestamp, location, device_model)))
]) AS outcome FROM silver_network_performance
UNION ALL
SELECT 'silver_incremental_merge' AS table_name, unnest([
    ('not_null(location)', 'location', 99, count(*), count(location)),
    ('not_null(event_timestamp)', 'event_timestamp', 99, count(*), count(event_timestamp)),
    ('not_null(download_mbps)', 'download_mbps', 99, count(*), count(download_mbps)),
    ('not_null(latency_ms)', 'latency_ms', 99, count(*), count(latency_ms)),
    ('range(latency_ms,[0,2000])', 'latency_ms', 99, count(latency_ms),
        count(*) FILTER (latency_ms BETWEEN 0 AND 2000)),
    ('range(jitter_ms,[0,1000])', 'jitter_ms', 99, count(jitter_ms), count(*) FILTER (jitter_ms BETWEEN 0 AND 1000)),
    ('positive(download_mbps)', 'download_mbps', 99, count(download_mbps), count(*) FILTER (download_mbps > 0)),
    ('positive(upload_mbps)', 'upload_mbps', 99, count(upload_mbps), count(*) FILTER (upload_mbps > 0)),
    ('positive(latency_ms)', 'latency_ms', 99, count(latency_ms), count(*) FILTER (latency_ms > 0)),
    ('accepted_values(network_type)', 'network_type', 95, count(network_type),
        count(*) FILTER (network_type IN ('5G', '5G NSA', '5G SA', '4G', 'LTE', '3G'))),
    ('accepted_values(performance_tier)', 'performance_tier', 95, count(performance_tier),
        count(*) FILTER (performance_tier IN ('Ultra', 'High', 'Medium', 'Low'))),
    ('no_duplicates(event_timestamp,location,device_model)', '', 99, count(*),
        count(DISTINCT row(event_timestamp, location, device_model)))
]) AS outcome FROM silver_incremental_merge
UNION ALL
SELECT 'silver_customer' AS table_name, unnest([
    ('not_null(customer_id)', 'customer_id', 99, count(*), count(customer_id)),
    ('not_null(monthly_charges)', 'monthly_charges', 99, count(*), count(monthly_charges)),
    ('not_null(contract_type)', 'contract_type', 99, count(*), count(contract_type)),
    ('range(monthly_charges,[0,500])', 'monthly_charges', 99, count(monthly_charges),
        count(*) FILTER (monthly_charges BETWEEN 0 AND 500)),
    ('positive(monthly_charges)', 'monthly_charges', 99, count(monthly_charges),
        count(*) FILTER (monthly_charges > 0)),
    ('positive(tenure_months)', 'tenure_months', 99, count(tenure_months), count(*) FILTER (tenure_months > 0)),
    ('accepted_values(gender)', 'gender', 95, count(gender),
        count(*) FILTER (gender IN ('male', 'female', 'unknown'))),
    ('accepted_values(contract_type)', 'contract_type', 95, count(contract_type),
        count(*) FILTER (contract_type IN ('Month-to-month', 'One year', 'Two year'))),
    ('accepted_values(internet_service)', 'internet_service', 95, count(internet_service),
        count(*) FILTER (internet_service IN ('DSL', 'Fiber optic', 'No'))),
    ('no_duplicates(customer_id)', '', 99, count(*), count(DISTINCT row(customer_id)))
]) AS outcome FROM silver_customer
