SELECT DISTINCT year FROM ${dated_headers} ORDER BY year DESC NULLS LAST
