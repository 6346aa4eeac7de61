-- uses: gold_customer_experience
SELECT
    revenue_segment,
    sum(customer_count)::BIGINT AS total_customers,
    sum(churned_customers)::BIGINT AS churned,
    round(avg(churn_rate_pct)::DECIMAL(38, 9), 2)::DOUBLE AS churn_rate_pct,
    round(avg(avg_monthly_charges)::DECIMAL(38, 9), 2)::DOUBLE AS avg_monthly_charges,
    round(avg(avg_clv)::DECIMAL(38, 9), 2)::DOUBLE AS avg_clv,
    round(avg(avg_churn_risk_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_risk_score
FROM gold_customer_experience
GROUP BY ALL
