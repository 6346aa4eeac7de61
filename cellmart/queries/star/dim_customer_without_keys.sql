-- uses: versioned_months
SELECT customer_id, gender, senior_citizen, partner, dependents, internet_service, streaming_tv, streaming_movies,
    tech_support, online_security, phone_service, multiple_lines, scd_start_date, scd_end_date,
    scd_end_date IS NULL AS is_current
FROM versioned_months
WHERE snapshot_date = scd_start_date
