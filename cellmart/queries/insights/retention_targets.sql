-- uses: silver_customer
SELECT customer_id,
    row_number() OVER (ORDER BY churn_risk_score DESC, monthly_charges DESC, customer_id) AS target_rank,
    churn_risk_score, monthly_charges, clv, contract_type, tech_support
FROM silver_customer
WHERE NOT churn
QUALIFY target_rank <= (count(*) OVER () + 9) // 10
