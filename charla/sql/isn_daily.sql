-- Daily net satisfaction index of bot-only answers from the last :dias days:
-- (count of scores 6-7 minus count of 1-4) * 100 / count of scores 1-7, half up to 2 decimals.
WITH scored AS (
  SELECT to_date(Fecha) AS fecha,
         CASE WHEN EvalIA RLIKE '^\\s*[+-]?[0-9]+\\s*$' THEN try_cast(trim(EvalIA) AS INT) END AS eval_ia
  FROM IDENTIFIER(:view)
  WHERE AtencionIA = 'Si' AND OperadorAbre = 'robot' AND OperadorCierra = 'robot'
    AND EvalIA IS NOT NULL AND trim(EvalIA) <> ''
    AND Fecha >= CAST(date_sub(:as_of, :dias) AS TIMESTAMP)
),
counts AS (
  SELECT fecha, count(*) AS n,
         count_if(eval_ia >= 6) - count_if(eval_ia <= 4) AS d
  FROM scored WHERE eval_ia BETWEEN 1 AND 7 GROUP BY fecha
)
SELECT fecha,
       CAST(CAST(sign(d) * floor((abs(d) * 20000 + n) / (2 * n)) AS DECIMAL(38,0)) / 100 AS DECIMAL(27,2)) AS isn
FROM counts
