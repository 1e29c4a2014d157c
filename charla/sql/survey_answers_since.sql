-- Survey answers given at or after :desde whose bot-attention flag equals :flag.
SELECT *
FROM IDENTIFIER(:view)
WHERE Fecha >= :desde
  AND AtencionIA = :flag
