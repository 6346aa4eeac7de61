-- uses: silver_customer, batch_versions
WITH wanted (snapshot, version_no) AS (
    SELECT 'version_0', 0
    UNION ALL SELECT 'version_2', least(2, count(*))::INT FROM batch_versions
    UNION ALL SELECT 'as_of', coalesce(max(version_no), 0) FROM batch_versions
        WHERE version_time <= TIMESTAMPTZ '2025-06-02 12:00:00+00'
), states AS (
    SELECT 0 AS since, NULL AS changed_at, NULL AS update_id, customer_id, gender, contract_type, monthly_charges, churn
    FROM silver_customer
    UNION ALL
    SELECT v.version_no, u.changed_at, u.update_id, u.customer_id, if(c.customer_id IS NULL, 'unknown', c.gender),
        u.contract_type, u.monthly_charges, u.churn
    FROM subscriber_updates u
    JOIN batch_versions v USING (batch_no)
    LEFT JOIN silver_customer c ON c.customer_id = u.customer_id
    WHERE u.customer_id IS NOT NULL
)
SELECT snapshot, customer_id, version_no, gender, contract_type, monthly_charges, churn
FROM wanted JOIN states ON since <= version_no
QUALIFY row_number() OVER (PARTITION BY snapshot, customer_id ORDER BY since DESC, changed_at DESC, update_id DESC) = 1
