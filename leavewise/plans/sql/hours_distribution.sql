, per_value AS (SELECT hours, COUNT(*) AS periods FROM silver GROUP BY hours)
SELECT hours, periods,
       SUM(periods) OVER (ORDER BY hours ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / SUM(periods) OVER () AS cumulative_share
FROM per_value
