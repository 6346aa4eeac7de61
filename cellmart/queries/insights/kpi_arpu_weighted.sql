-- uses: silver_customer
SELECT dimension, segment, count(*) AS active_customers, sum(monthly_charges) AS total_monthly_revenue,
    avg(monthly_charges) AS arpu
FROM (SELECT *, 'all' AS "all" FROM silver_customer WHERE NOT churn)
UNPIVOT INCLUDE NULLS (segment FOR dimension IN ("all", contract_type, internet_service))
GROUP BY ALL
