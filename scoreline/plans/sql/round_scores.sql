-- Exact weighted mean times bonus per user and known round, ranked within the round.
WITH acts AS (
  SELECT b.userId, b.activityId, a.roundId, b.best * a.activityWeight AS activityScore, a.activityWeight
  FROM (SELECT userId, activityId, max(scoreOfAccuracy) AS best FROM quiz_answers GROUP BY userId, activityId) b
  JOIN quiz_activities a ON a.activityId = b.activityId
), sums AS (
  SELECT userId, roundId,
         coalesce(sum(CAST(round(round(activityScore, 6) * 1000000) AS BIGINT)), 0) AS s,
         coalesce(sum(CAST(round(round(activityWeight, 6) * 1000000) AS BIGINT)), 0) AS w
  FROM acts GROUP BY userId, roundId
), scored AS (
  SELECT s.userId, s.roundId, r.roundName,
         CASE WHEN s.s = 0 OR s.w = 0 THEN 0.0
              ELSE (CAST(s.s AS DOUBLE) / CAST(s.w AS DOUBLE)) * r.roundScoreBonus END AS roundScore
  FROM sums s JOIN quiz_rounds r ON r.roundId = s.roundId
)
SELECT userId, roundId, roundName, roundScore,
       CAST(rank() OVER (PARTITION BY roundId ORDER BY round(roundScore, 6) DESC NULLS LAST) AS INTEGER) AS rank
FROM scored
