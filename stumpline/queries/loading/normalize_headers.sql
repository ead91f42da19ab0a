WITH match_headers AS (${document_headers}) SELECT * FROM ${match_info}
