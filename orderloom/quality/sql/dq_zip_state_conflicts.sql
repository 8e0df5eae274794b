WITH votes AS (
    SELECT zip_code_prefix, state, count(*) AS points
    FROM judged_points
    WHERE reason IS NULL AND state IS NOT NULL
    GROUP BY ALL
), winners AS (SELECT DISTINCT ON (zip_code_prefix) * FROM votes ORDER BY points DESC, state)
SELECT zip_code_prefix, votes.state AS staged_state, votes.points AS staged_state_points,
       winners.state AS usual_state, winners.points AS usual_state_points
FROM votes
JOIN stage_geolocation USING (zip_code_prefix, state)
JOIN winners USING (zip_code_prefix)
WHERE votes.points < winners.points
