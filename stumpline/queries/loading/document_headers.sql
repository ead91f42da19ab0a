SELECT id, meta.created AS match_date, info FROM match_docs
