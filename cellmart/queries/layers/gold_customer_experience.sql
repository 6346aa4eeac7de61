-- uses: silver_customer
SELECT
    contract_type, internet_service, tenure_segment, revenue_segment, gender,
    count(*) AS customer_count,
    round(avg(monthly_charges)::DECIMAL(38, 9), 2)::DOUBLE AS avg_monthly_charges,
    round(sum(monthly_charges)::DECIMAL(38, 9), 2)::DOUBLE AS total_monthly_revenue,
    round(avg(total_charges)::DECIMAL(38, 9), 2)::DOUBLE AS avg_total_charges,
    round(avg(clv)::DECIMAL(38, 9), 2)::DOUBLE AS avg_clv,
    round(sum(clv)::DECIMAL(38, 9), 2)::DOUBLE AS total_clv,
    count(*) FILTER (churn) AS churned_customers,
    round((100 * count(*) FILTER (churn) / count(*))::DECIMAL(38, 9), 2)::DOUBLE AS churn_rate_pct,
    round((100 - 100 * count(*) FILTER (churn) / count(*))::DECIMAL(38, 9), 2)::DOUBLE AS retention_rate_pct,
    round(avg(tenure_months)::DECIMAL(38, 9), 2)::DOUBLE AS avg_tenure_months,
    round((100 * count(*) FILTER (streaming_tv) / count(*))::DECIMAL(38, 9), 2)::DOUBLE AS pct_streaming_tv,
    round((100 * count(*) FILTER (tech_support) / count(*))::DECIMAL(38, 9), 2)::DOUBLE AS pct_tech_support,
    round(avg(churn_risk_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_churn_risk_score
FROM silver_customer
GROUP BY ALL
