-- Every billing row, with whether it is valid, and its place among the valid rows of its export and id.
-- The current export has no snapshot date.
WITH tidy AS (
    SELECT
        snapshot_date,
        nullif(customer_id, '') AS customer_id,
        nullif(gender, '') AS gender,
        senior_citizen,
        nullif(partner, '') AS partner,
        nullif(dependents, '') AS dependents,
        tenure_months,
        nullif(phone_service, '') AS phone_service,
        nullif(multiple_lines, '') AS multiple_lines,
        nullif(internet_service, '') AS internet_service,
        nullif(online_security, '') AS online_security,
        nullif(online_backup, '') AS online_backup,
        nullif(device_protection, '') AS device_protection,
        nullif(tech_support, '') AS tech_support,
        nullif(streaming_tv, '') AS streaming_tv,
        nullif(streaming_movies, '') AS streaming_movies,
        nullif(contract_type, '') AS contract_type,
        nullif(paperless_billing, '') AS paperless_billing,
        nullif(payment_method, '') AS payment_method,
        if(isfinite(monthly_charges), monthly_charges, NULL) AS monthly_charges,
        nullif(total_charges, '') AS total_charges,
        nullif(churn, '') AS churn
    FROM (SELECT NULL::DATE AS snapshot_date, * FROM subscribers UNION ALL SELECT * FROM subscriber_snapshots)
)
SELECT *,
    coalesce(customer_id IS NOT NULL AND monthly_charges > 0, false) AS is_valid,
    row_number() OVER (PARTITION BY snapshot_date, is_valid, trim(customer_id, ' ') ORDER BY
        customer_id NULLS FIRST, gender NULLS FIRST, senior_citizen NULLS FIRST, partner NULLS FIRST,
        dependents NULLS FIRST, tenure_months NULLS FIRST, phone_service NULLS FIRST,
        multiple_lines NULLS FIRST, internet_service NULLS FIRST, online_security NULLS FIRST,
        online_backup NULLS FIRST, device_protection NULLS FIRST, tech_support NULLS FIRST,
        streaming_tv NULLS FIRST, streaming_movies NULLS FIRST, contract_type NULLS FIRST,
        paperless_billing NULLS FIRST, payment_method NULLS FIRST, monthly_charges NULLS FIRST,
        total_charges NULLS FIRST, churn NULLS FIRST) AS place
FROM tidy
