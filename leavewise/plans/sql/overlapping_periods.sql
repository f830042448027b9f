, v AS (SELECT * FROM silver WHERE vacation_end >= vacation_start),
v2 AS (SELECT *, ROW_NUMBER() OVER () AS rid FROM v),
p AS (SELECT a.rid, CAST(COUNT(*) AS BIGINT) AS overlaps,
             CAST(MAX(date_diff('day', greatest(a.vacation_start, b.vacation_start),
                                least(a.vacation_end, b.vacation_end)) + 1) AS INTEGER) AS max_shared_days
      FROM v2 a JOIN v2 b ON a.employee_id = b.employee_id AND a.rid <> b.rid
        AND b.vacation_start <= a.vacation_end AND b.vacation_end >= a.vacation_start
      GROUP BY a.rid)
SELECT v2.employee_id, v2.employee_name, v2.department, v2.vacation_start, v2.vacation_end, v2.absences, v2.status,
       p.overlaps, p.max_shared_days
FROM v2 JOIN p ON v2.rid = p.rid
