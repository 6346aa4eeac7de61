-- uses: gold_customer_experience
SELECT
    tenure_segment, contract_type,
    sum(customer_count)::BIGINT AS total_customers,
    round(avg(avg_clv)::DECIMAL(38, 9), 2)::DOUBLE AS avg_clv,
    round(sum(total_clv)::DECIMAL(38, 9), 2)::DOUBLE AS total_clv,
    round(avg(avg_monthly_charges)::DECIMAL(38, 9), 2)::DOUBLE AS arpu,
    round(avg(churn_rate_pct)::DECIMAL(38, 9), 2)::DOUBLE AS churn_rate_pct
FROM gold_customer_experience
GROUP BY ALL
