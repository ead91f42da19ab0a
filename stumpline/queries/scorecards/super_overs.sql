WITH sides AS (
    SELECT id, generate_subscripts(innings, 1)::INT AS innings_no, unnest(innings) AS side
    FROM match_docs
),
tie_breaks AS (
    SELECT *, coalesce(flatten([o.deliveries FOR o IN side.overs]), []) AS balls
    FROM sides
    WHERE innings_no > 2
)
SELECT
    id, innings_no, side.team, len(balls) AS deliveries,
    coalesce(list_sum([b.runs.total FOR b IN balls]), 0)::BIGINT AS runs,
    len([1 FOR b IN balls IF b.wickets IS NOT NULL]) AS wickets
FROM tie_breaks
