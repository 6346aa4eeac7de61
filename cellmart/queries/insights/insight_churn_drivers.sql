-- uses: silver_customer
SELECT factor, level, count(*) AS customers, count(*) FILTER (churn) AS churned,
    100 * churned / customers AS churn_rate_pct,
    churned / customers / (SELECT nullif(avg(churn::INT), 0) FROM silver_customer) AS lift,
    count(*) FILTER (NOT tech_support) AS no_support_customers,
    100 * avg(churn::INT) FILTER (NOT tech_support) AS no_support_churn_pct
FROM silver_customer
UNPIVOT INCLUDE NULLS (
    level FOR factor IN (internet_service, contract_type, tenure_segment, payment_method, revenue_segment))
GROUP BY factor, level
