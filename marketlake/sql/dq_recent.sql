-- Newest ten hard results.
SELECT *, CAST(row_number() OVER (ORDER BY checked_at DESC, check_name ASC) AS INTEGER) AS rank
FROM (SELECT * FROM history_rows WHERE level = 'hard' ORDER BY checked_at DESC, check_name ASC LIMIT 10)
