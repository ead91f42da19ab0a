-- Each match once.
SELECT DISTINCT ON (id) * FROM ${dated_headers}
