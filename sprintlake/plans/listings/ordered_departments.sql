SELECT *, row_number() OVER (ORDER BY sort NULLS FIRST, id) AS position FROM departments
