SELECT
    strftime(moment, '%Y%m%d%H')::BIGINT AS time_key,
    moment::DATE AS date_actual,
    year(moment)::INT AS year,
    quarter(moment)::INT AS quarter,
    month(moment)::INT AS month,
    monthname(moment) AS month_name,
    weekofyear(moment)::INT AS week_of_year,
    day(moment)::INT AS day_of_month,
    (dayofweek(moment) + 1)::INT AS day_of_week,
    dayname(moment) AS day_name,
    hour(moment)::INT AS hour,
    isodow(moment) > 5 AS is_weekend,
    hour(moment) BETWEEN 8 AND 22 AS is_peak_hour,
    format('Q{}-{}', quarter(moment), year(moment)) AS fiscal_quarter
FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 HOUR) AS hours (moment)
