WITH tossed AS (
    SELECT
        id, info.venue, info.outcome.winner, info.toss.winner AS toss_winner,
        if(toss_winner = team1, team2, team1) AS toss_loser,
        if(info.toss.decision = 'bat', toss_winner, toss_loser) AS team,
        if(info.toss.decision = 'bat', toss_loser, toss_winner) AS chaser
    FROM ${distinct_headers}
    WHERE team1 <> team2 AND info.toss.winner IN (team1, team2) AND info.toss.decision IS NOT NULL
)
SELECT
    venue,
    count(*) AS matches,
    count(*) FILTER (winner IN (team, chaser)) AS decided,
    count(*) FILTER (winner = chaser) AS chase_wins,
    count(*) FILTER (winner = toss_winner) AS toss_wins,
    avg(score) AS mean_first,
    median(score::DOUBLE) AS median_first
FROM tossed
LEFT JOIN (SELECT id, team, sum(runs) AS score FROM ${distinct_balls} GROUP BY ALL) USING (id, team)
GROUP BY ALL
