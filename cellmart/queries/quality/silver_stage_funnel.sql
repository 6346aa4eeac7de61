-- uses: judged_readings, judged_sessions, judged_subscribers
WITH readings AS (
    SELECT *, complete AND signal_strength_dbm BETWEEN -140 AND -40 AS in_range FROM judged_readings
), stages (table_name, stage, passed, failed, total) AS (
    SELECT 'signal_metrics', 'nulls', count(*) FILTER (complete), count(*) FILTER (NOT complete), count(*)
    FROM readings
    UNION ALL
    SELECT 'signal_metrics', 'signal_range', count(*) FILTER (in_range),
        count(*) FILTER (complete AND NOT in_range), count(*)
    FROM readings
    UNION ALL
    SELECT 'signal_metrics', 'latency', count(*) FILTER (in_range AND latency_ms > 0),
        count(*) FILTER (in_range AND latency_ms <= 0), count(*)
    FROM readings
    UNION ALL
    SELECT 'signal_metrics', 'throughput', count(*) FILTER (is_valid),
        count(*) FILTER (in_range AND latency_ms > 0 AND throughput_mbps < 0), count(*)
    FROM readings
    UNION ALL
    SELECT 'signal_metrics', 'duplicates', count(*) FILTER (place = 1), count(*) FILTER (place > 1), count(*)
    FROM readings WHERE is_valid
    UNION ALL
    SELECT 'network_performance', 'nulls', count(*) FILTER (complete), count(*) FILTER (NOT complete), count(*)
    FROM judged_sessions WHERE delivery = 1
    UNION ALL
    SELECT 'customer', 'nulls', count(customer_id), count(*) - count(customer_id), count(*)
    FROM judged_subscribers WHERE snapshot_date IS NULL
)
SELECT *,
    if(total = 0, 0, round((100 * passed / total)::DECIMAL(38, 9), 2)::DOUBLE) AS pass_pct,
    CASE WHEN failed = 0 THEN 'PASS' WHEN pass_pct > 95 THEN 'WARN' ELSE 'FAIL' END AS status
FROM stages
