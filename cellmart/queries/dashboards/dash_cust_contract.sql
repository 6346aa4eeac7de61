-- uses: gold_customer_experience
SELECT
    contract_type,
    sum(customer_count)::BIGINT AS total_customers,
    sum(churned_customers)::BIGINT AS churned,
    round(avg(churn_rate_pct)::DECIMAL(38, 9), 2)::DOUBLE AS churn_rate_pct,
    round(avg(retention_rate_pct)::DECIMAL(38, 9), 2)::DOUBLE AS retention_rate_pct,
    round(avg(avg_monthly_charges)::DECIMAL(38, 9), 2)::DOUBLE AS arpu,
    round(avg(avg_clv)::DECIMAL(38, 9), 2)::DOUBLE AS avg_clv
FROM gold_customer_experience
GROUP BY ALL
