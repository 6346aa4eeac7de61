SELECT batch_no,
    row_number() OVER (ORDER BY batch_no)::INT AS version_no,
    max(max(changed_at)) OVER (ORDER BY batch_no) AS version_time
FROM subscriber_updates
GROUP BY batch_no
