WITH documents AS (
    SELECT bug_id, [place || ':' || string_split(feature_text, ' ')[place] FOR place IN range(1, 7)] AS tokens
    FROM {{title_features}} WHERE title_length > 0
), terms AS (
    SELECT bug_id, unnest(tokens || [tokens[place] || ' ' || tokens[place + 1] FOR place IN range(1, 6)]) AS term
    FROM documents
), vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index,
           ln((1 + (SELECT count(*) FROM documents)) / (1 + frequency)) + 1 AS idf
    FROM (SELECT term, count(*) AS frequency FROM terms GROUP BY term ORDER BY frequency DESC, term LIMIT 100)
)
SELECT bug_id, term, term_index, idf / sqrt(sum(idf * idf) OVER (PARTITION BY bug_id)) AS weight
FROM terms JOIN vocabulary USING (term)
