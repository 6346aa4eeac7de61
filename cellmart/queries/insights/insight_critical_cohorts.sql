-- uses: silver_customer
SELECT contract_type, internet_service, tenure_segment, count(*) AS customers, count(*) FILTER (churn) AS churned,
    100 * churned / customers AS churn_rate_pct, avg(monthly_charges) AS avg_monthly_charges,
    customers * avg_monthly_charges * churn_rate_pct / 100 AS monthly_revenue_at_risk
FROM silver_customer
GROUP BY contract_type, internet_service, tenure_segment
HAVING churn_rate_pct > 50
