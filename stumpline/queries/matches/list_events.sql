SELECT DISTINCT year, event_name AS name FROM ${dated_headers} WHERE year IS NOT NULL
