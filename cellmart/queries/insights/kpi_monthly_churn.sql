-- uses: cleaned_billing
SELECT
    later.snapshot_date, earlier.contract_type,
    count(*) AS active_before,
    count(*) FILTER (later.churn) AS churned,
    100 * churned / active_before AS monthly_churn_pct,
    coalesce(sum(earlier.monthly_charges) FILTER (later.churn), 0) AS lost_monthly_revenue,
    CASE WHEN 1000 * churned < 15 * active_before THEN 'below' WHEN 1000 * churned <= 25 * active_before THEN 'within'
         ELSE 'above' END AS against_industry
FROM cleaned_billing later
ASOF JOIN cleaned_billing earlier ON later.customer_id = earlier.customer_id AND later.snapshot_date > earlier.snapshot_date
WHERE NOT earlier.churn AND date_diff('month', earlier.snapshot_date, later.snapshot_date) = 1
GROUP BY later.snapshot_date, earlier.contract_type
