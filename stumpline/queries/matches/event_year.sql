SELECT match_date AS meta_date, year FROM ${dated_headers}
