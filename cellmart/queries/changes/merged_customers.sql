-- uses: silver_customer
WITH latest AS (
    SELECT * FROM subscriber_updates WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_no DESC, changed_at DESC, update_id DESC) = 1
)
SELECT c.* REPLACE (
        coalesce(c.customer_id, u.customer_id) AS customer_id,
        if(c.customer_id IS NULL, 'unknown', c.gender) AS gender,
        if(u.update_id IS NULL, c.contract_type, u.contract_type) AS contract_type,
        if(u.update_id IS NULL, c.monthly_charges, u.monthly_charges) AS monthly_charges,
        if(u.update_id IS NULL, c.churn, u.churn) AS churn),
    u.update_id AS last_update_id
FROM silver_customer c FULL JOIN latest u ON c.customer_id = u.customer_id
