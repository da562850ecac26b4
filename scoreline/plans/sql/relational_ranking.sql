-- Ranking from the base tables, one row per user and answered activity.
WITH best AS (SELECT userId, activityId, max(scoreOfAccuracy) AS best FROM quiz_answers GROUP BY userId, activityId),
scored AS (
  SELECT b.userId, a.roundId, r.roundName,
         coalesce((r.roundScoreBonus * (a.activityWeight * b.best)) / nullif(a.activityWeight, 0), 0.0) AS roundScore,
         u.userName, u.groupId
  FROM best b
  JOIN quiz_activities a ON a.activityId = b.activityId
  JOIN quiz_rounds r ON r.roundId = a.roundId
  JOIN quiz_users u ON u.userId = b.userId
)
SELECT *, CAST(rank() OVER (PARTITION BY roundId ORDER BY round(roundScore, 6) DESC) AS INTEGER) AS ranking
FROM scored
