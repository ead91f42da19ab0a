SELECT id, meta.created AS match_date, innings FROM match_docs
