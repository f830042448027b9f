SELECT department,
  COALESCE(SUM(hours) FILTER (WHERE month(vacation_start) = 1), 0.0) AS m01,
  COALESCE(SUM(hours) FILTER (WHERE month(vacation_start) = 2), 0.0) AS m02,
  COALESCE(SUM(hours) FILTER (WHERE month(vacation_start) = 3), 0.0) AS m03,
  COALESCE(SUM(hours) FILTER (WHERE month(vacation_start) = 4), 0.0) AS m04,
  COALESCE(SUM(hours) FILTER (WHERE month(vacation_start) = 5), 0.0) AS m05,
  COALESCE(SUM(hours) FILTER (WHERE month(vacation_start) = 6), 0.0) AS m06,
  COALESCE(SUM(hours) FILTER (WHERE month(vacation_start) = 7), 0.0) AS m07,
  COALESCE(SUM(hours) FILTER (WHERE month(vacation_start) = 8), 0.0) AS m08,
  COALESCE(SUM(hours) FILTER (WHERE month(vacation_start) = 9), 0.0) AS m09,
  COALESCE(SUM(hours) FILTER (WHERE month(vacation_start) = 10), 0.0) AS m10,
  COALESCE(SUM(hours) FILTER (WHERE month(vacation_start) = 11), 0.0) AS m11,
  COALESCE(SUM(hours) FILTER (WHERE month(vacation_start) = 12), 0.0) AS m12,
  SUM(hours) AS year_total
FROM silver WHERE year(vacation_start) = 2024 GROUP BY department
