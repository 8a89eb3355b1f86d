-- Share of failed checks per level in the 720 hours up to 2024-12-01.
SELECT level, count(*) AS checks, count_if(status = 'fail') AS failed,
       CAST(count_if(status = 'fail') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS failure_rate
FROM history_rows
WHERE checked_at > TIMESTAMP '2024-12-01 00:00:00' - INTERVAL 720 HOUR AND checked_at <= TIMESTAMP '2024-12-01 00:00:00'
GROUP BY level
