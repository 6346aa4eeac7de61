-- uses: silver_customer
WITH candidates AS (
    SELECT 'automatic_payment' AS offer, payment_method <> 'Electronic check' AS has_it, * FROM silver_customer
    WHERE payment_method = 'Electronic check' OR regexp_matches(payment_method, 'automatic|Direct debit|Card on file')
    UNION ALL
    SELECT 'support_for_new_fiber', tech_support, * FROM silver_customer
    WHERE tenure_months <= 6 AND internet_service = 'Fiber optic'
    UNION ALL
    SELECT 'support_for_high_charges', tech_support, * FROM silver_customer WHERE monthly_charges >= 70
), compared AS (
    SELECT *, avg(churn::INT) FILTER (has_it) OVER peer_group AS peer_rate
    FROM candidates
    WINDOW peer_group AS (PARTITION BY offer, contract_type, internet_service, tenure_segment)
    QUALIFY count(DISTINCT has_it) OVER peer_group = 2
)
SELECT
    offer,
    count(*) FILTER (NOT has_it) AS customers,
    count(*) FILTER (has_it) AS peers,
    100 * avg(churn::INT) FILTER (NOT has_it) AS churn_rate_pct,
    100 * avg(peer_rate) FILTER (NOT has_it) AS peer_churn_rate_pct,
    sum(group_charges * (churn::INT - peer_rate)) FILTER (NOT has_it) AS monthly_revenue_to_keep
FROM (
    SELECT *, avg(monthly_charges) OVER (PARTITION BY offer, has_it, contract_type, internet_service, tenure_segment)
        AS group_charges
    FROM compared)
GROUP BY offer
