SELECT unnest(list(DISTINCT id)) AS id, min(id) AS kept_id, count(DISTINCT id) AS n_ids
FROM ${document_outlines}
WHERE len(totals) > 0
GROUP BY innings
HAVING n_ids > 1
