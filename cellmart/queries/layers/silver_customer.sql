-- uses: cleaned_billing
SELECT * EXCLUDE (snapshot_date, multiple_lines) FROM cleaned_billing WHERE snapshot_date IS NULL
