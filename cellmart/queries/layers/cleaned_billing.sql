-- uses: judged_subscribers
SELECT
    trim(customer_id, ' ') AS customer_id,
    lower(trim(gender, ' ')) AS gender,
    senior_citizen <> 0 AS senior_citizen,
    coalesce(lower(partner) = 'yes', false) AS partner,
    coalesce(lower(dependents) = 'yes', false) AS dependents,
    tenure_months,
    CASE WHEN tenure_months <= 6 THEN 'New (0-6m)' WHEN tenure_months <= 24 THEN 'Growing (7-24m)'
         WHEN tenure_months <= 48 THEN 'Established (25-48m)' ELSE 'Loyal (48m+)' END AS tenure_segment,
    coalesce(lower(phone_service) = 'yes', false) AS phone_service,
    trim(internet_service, ' ') AS internet_service,
    coalesce(lower(online_security) = 'yes', false) AS online_security,
    coalesce(lower(tech_support) = 'yes', false) AS tech_support,
    coalesce(lower(streaming_tv) = 'yes', false) AS streaming_tv,
    coalesce(lower(streaming_movies) = 'yes', false) AS streaming_movies,
    trim(contract_type, ' ') AS contract_type,
    coalesce(lower(paperless_billing) = 'yes', false) AS paperless_billing,
    trim(payment_method, ' ') AS payment_method,
    monthly_charges,
    if(isfinite(billed), billed, NULL) AS total_charges,
    CASE WHEN monthly_charges < 30 THEN 'Low (<$30)' WHEN monthly_charges < 70 THEN 'Mid ($30-70)'
         ELSE 'High ($70+)' END AS revenue_segment,
    coalesce(lower(churn) = 'yes', false) AS churn,
    round((monthly_charges * tenure_months)::DECIMAL(38, 9), 2)::DOUBLE AS clv,
    (if(trim(contract_type, ' ') = 'Month-to-month', 40, 10)
        + CASE WHEN tenure_months <= 6 THEN 30 WHEN tenure_months <= 12 THEN 20 ELSE 5 END
        + if(monthly_charges > 70, 20, 10)
        + if(trim(internet_service, ' ') = 'Fiber optic', 10, 0))::DOUBLE AS churn_risk_score,
    snapshot_date, multiple_lines
FROM (SELECT *, try_cast(replace(total_charges, ' ', '') AS DOUBLE) AS billed FROM judged_subscribers)
WHERE is_valid AND place = 1
