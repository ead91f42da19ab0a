"""DataFrame transformations that process all matches at once.

Operators share these parameter names:

``documents``
    id, meta, info, innings; one row per match document.
``matches``
    Match headers flattened into columns by :func:`headers.staged_info`. Rows with the same
    id are duplicates.
``balls``
    The delivery table. Rows with the same id, team, over_no and ball are duplicates.
``messages``
    The scorers' feed. Rows with the same msg_id are duplicates.

Scorecard operators reflect the data as stored, including duplicates. Statistics deduplicate it.
"""
