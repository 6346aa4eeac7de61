-- uses: cleaned_billing
-- Every cleaned month of a customer, with the dates of the version it belongs to.
WITH compared AS (
    SELECT * EXCLUDE (tracked),
        if(tracked IS DISTINCT FROM lag(tracked) OVER months, snapshot_date, NULL) AS changed_on
    FROM (SELECT *, row(gender, senior_citizen, partner, dependents, internet_service, streaming_tv, streaming_movies,
                        tech_support, online_security, phone_service, multiple_lines) AS tracked
          FROM cleaned_billing WHERE snapshot_date IS NOT NULL)
    WINDOW months AS (PARTITION BY customer_id ORDER BY snapshot_date)
)
SELECT * EXCLUDE (changed_on),
    max(changed_on) OVER (months ROWS UNBOUNDED PRECEDING) AS scd_start_date,
    min(changed_on) OVER (months ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS scd_end_date
FROM compared
WINDOW months AS (PARTITION BY customer_id ORDER BY snapshot_date)
