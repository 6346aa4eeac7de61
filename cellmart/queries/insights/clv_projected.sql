-- uses: silver_customer
WITH known AS (
    SELECT * FROM silver_customer WHERE tenure_months >= 0
), hazards AS (
    SELECT contract_type, tenure_months AS month_no, count(*) / (
        SELECT count(*) FROM known later
        WHERE later.contract_type IS NOT DISTINCT FROM gone.contract_type AND later.tenure_months >= gone.tenure_months
    ) AS hazard
    FROM known gone
    WHERE churn
    GROUP BY contract_type, tenure_months
), months AS (
    SELECT c.*, product(1 - coalesce(hazard, 0)) OVER (PARTITION BY customer_id ORDER BY ahead) AS stays
    FROM (SELECT *, unnest(range(1, 25)) AS ahead FROM known WHERE NOT churn) c
    LEFT JOIN hazards h ON h.contract_type IS NOT DISTINCT FROM c.contract_type AND month_no = tenure_months + ahead
)
SELECT customer_id, contract_type, tenure_months, sum(stays) AS expected_months,
    sum(monthly_charges * stays / pow(1.01, ahead)) AS future_value, clv + future_value AS projected_clv
FROM months
GROUP BY customer_id, contract_type, tenure_months, clv
