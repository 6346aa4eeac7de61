-- uses: gold_customer_experience
SELECT
    internet_service,
    sum(customer_count)::BIGINT AS total_customers,
    sum(churned_customers)::BIGINT AS churned,
    round(avg(churn_rate_pct)::DECIMAL(38, 9), 2)::DOUBLE AS churn_rate_pct,
    round(avg(avg_monthly_charges)::DECIMAL(38, 9), 2)::DOUBLE AS arpu,
    round(avg(pct_streaming_tv)::DECIMAL(38, 9), 2)::DOUBLE AS pct_streaming_tv,
    round(avg(pct_tech_support)::DECIMAL(38, 9), 2)::DOUBLE AS pct_with_tech_support
FROM gold_customer_experience
GROUP BY ALL
