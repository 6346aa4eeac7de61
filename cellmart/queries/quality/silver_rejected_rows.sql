-- uses: judged_readings, judged_sessions, judged_subscribers
SELECT feed,
    CASE WHEN NOT complete THEN 'missing' WHEN NOT is_valid THEN 'out_of_range' ELSE 'duplicate' END AS reason,
    raw_key, timestamp_raw, raw_value
FROM (
    SELECT 'signal_readings' AS feed, complete AND throughput_mbps IS NOT NULL AS complete, is_valid, place,
        locality AS raw_key, timestamp_raw, signal_strength_dbm AS raw_value
    FROM judged_readings
    UNION ALL
    SELECT 'network_sessions', complete, is_valid, place, location, timestamp_raw, download_mbps
    FROM judged_sessions WHERE delivery = 1
    UNION ALL
    SELECT 'subscribers', customer_id IS NOT NULL AND monthly_charges IS NOT NULL, is_valid, place,
        customer_id, NULL, monthly_charges
    FROM judged_subscribers WHERE snapshot_date IS NULL
)
WHERE NOT is_valid OR place > 1
