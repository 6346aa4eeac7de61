-- uses: silver_customer
SELECT *,
    CASE WHEN churn_rate_pct >= 50 THEN 'Critical' WHEN churn_rate_pct >= 30 THEN 'High'
         WHEN churn_rate_pct >= 15 THEN 'Medium' ELSE 'Low' END AS churn_risk_tier
FROM (
  SELECT
    contract_type, internet_service, payment_method, tenure_segment,
    count(*) AS total_customers,
    count(*) FILTER (churn) AS churned,
    round(avg(monthly_charges)::DECIMAL(38, 9), 2)::DOUBLE AS avg_monthly_charges,
    round(avg(tenure_months)::DECIMAL(38, 9), 2)::DOUBLE AS avg_tenure_months,
    round(avg(clv)::DECIMAL(38, 9), 2)::DOUBLE AS avg_clv,
    round((100 * count(*) FILTER (churn) / count(*))::DECIMAL(38, 9), 2)::DOUBLE AS churn_rate_pct,
    round(avg(churn_risk_score)::DECIMAL(38, 9), 2)::DOUBLE AS avg_risk_score,
    count(*) FILTER (senior_citizen) AS senior_count,
    count(*) FILTER (partner) AS with_partner_count,
    count(*) FILTER (paperless_billing) AS paperless_count
  FROM silver_customer
  GROUP BY ALL
)
