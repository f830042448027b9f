, v AS (SELECT * FROM silver WHERE vacation_end >= vacation_start),
o AS (SELECT *, MAX(vacation_end) OVER (PARTITION BY employee_id ORDER BY vacation_start, vacation_end
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM v),
f AS (SELECT *, CASE WHEN reach IS NULL OR date_diff('day', reach, vacation_start) > 1 THEN 1 ELSE 0 END AS new FROM o),
g AS (SELECT *, SUM(new) OVER (PARTITION BY employee_id ORDER BY vacation_start, vacation_end
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span FROM f)
SELECT employee_id, MIN(vacation_start) AS span_start, MAX(vacation_end) AS span_end,
       CAST(date_diff('day', MIN(vacation_start), MAX(vacation_end)) + 1 AS INTEGER) AS span_days,
       COUNT(*) AS periods
FROM g GROUP BY employee_id, span
