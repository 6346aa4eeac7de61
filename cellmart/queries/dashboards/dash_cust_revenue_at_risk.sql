-- uses: gold_churn_analysis
SELECT
    contract_type, internet_service, payment_method, tenure_segment, total_customers, churned, churn_rate_pct,
    ((total_customers * (avg_monthly_charges * 100)::HUGEINT * (churn_rate_pct * 100)::HUGEINT + 5000) // 10000) / 100
        AS monthly_revenue_at_risk,
    avg_clv, churn_risk_tier
FROM gold_churn_analysis
ORDER BY monthly_revenue_at_risk DESC, contract_type NULLS FIRST, internet_service NULLS FIRST,
    payment_method NULLS FIRST, tenure_segment
LIMIT 20
