-- uses: sessions_by_generation, silver_signal_metrics, cleaned_billing, silver_customer
WITH children AS (
    SELECT 'session_time' AS relation, [event_date, event_hour::VARCHAR] AS child_key,
        event_date BETWEEN '2023-01-01' AND '2026-12-31' AS found
    FROM sessions_by_generation
    UNION ALL
    SELECT 'session_cell', [location, generation, carrier, band], EXISTS (
        FROM cell_sites c
        WHERE c.location = s.location AND c.network_type = s.generation AND c.carrier = s.carrier AND c.band = s.band)
    FROM sessions_by_generation s
    UNION ALL
    SELECT 'session_device', [device_model], device_model IN (SELECT device_model FROM device_catalog)
    FROM sessions_by_generation
    UNION ALL
    SELECT 'signal_time', [event_date, event_hour::VARCHAR], event_year BETWEEN 2023 AND 2026
    FROM silver_signal_metrics
    UNION ALL
    SELECT 'signal_cell', [locality, network_type_clean], EXISTS (
        FROM cell_sites c WHERE c.location = r.locality AND c.network_type = r.network_type_clean)
    FROM silver_signal_metrics r
    UNION ALL
    SELECT 'usage_customer', [customer_id], customer_id IN (SELECT customer_id FROM silver_customer)
    FROM cleaned_billing WHERE year(snapshot_date) BETWEEN 2023 AND 2026
)
SELECT relation,
    count(child_key) AS total_rows,
    count(*) FILTER (has_null) AS null_key_rows,
    count(*) FILTER (NOT has_null AND NOT found) AS orphan_rows,
    count(DISTINCT child_key) FILTER (NOT has_null AND NOT found) AS orphan_keys
FROM (SELECT unnest(['session_time', 'session_cell', 'session_device', 'signal_time', 'signal_cell',
                     'usage_customer']) AS relation)
LEFT JOIN (SELECT *, list_count(child_key) < len(child_key) AS has_null FROM children) USING (relation)
GROUP BY relation
