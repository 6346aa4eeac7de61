-- uses: silver_customer, batch_versions
WITH touched AS (
    SELECT batch_no,
        batch_no = min(batch_no) OVER (PARTITION BY customer_id)
            AND customer_id NOT IN (SELECT customer_id FROM silver_customer) AS is_new
    FROM (SELECT DISTINCT batch_no, customer_id FROM subscriber_updates WHERE customer_id IS NOT NULL)
), writes AS (
    SELECT version_no, 'MERGE' AS operation, batch_no, version_time,
        count(*) FILTER (is_new) AS rows_inserted, count(*) FILTER (NOT is_new) AS rows_updated
    FROM batch_versions LEFT JOIN touched USING (batch_no)
    GROUP BY ALL
    UNION ALL
    SELECT 0, 'WRITE', NULL, NULL, count(*), 0 FROM silver_customer
)
SELECT *, sum(rows_inserted) OVER (ORDER BY version_no)::BIGINT AS row_count FROM writes
