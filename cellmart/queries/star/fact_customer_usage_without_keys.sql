-- uses: versioned_months
SELECT customer_id, strftime(snapshot_date, '%Y%m%d00')::BIGINT AS time_key, scd_start_date, monthly_charges,
    total_charges, tenure_months, churn, churn_risk_score, clv, contract_type, payment_method, paperless_billing,
    revenue_segment, tenure_segment
FROM versioned_months
WHERE year(snapshot_date) BETWEEN 2023 AND 2026
