WITH s AS (SELECT department, COUNT(*) AS n FROM leave_records WHERE department IS NOT NULL GROUP BY 1),
k AS (SELECT department, n,
             lower(regexp_replace(trim(nfc_normalize(department), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\s+', ' ', 'g')) AS normalized
      FROM s)
SELECT normalized, list_sort(list(department)) AS variants, COUNT(*) AS variant_count,
       CAST(SUM(n) AS BIGINT) AS row_count
FROM k GROUP BY normalized
