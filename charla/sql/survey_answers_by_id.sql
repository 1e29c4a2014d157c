-- Every survey answer, in response-id order (for previews).
SELECT *
FROM IDENTIFIER(:view)
ORDER BY IdRespuesta
