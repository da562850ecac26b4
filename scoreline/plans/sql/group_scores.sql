-- Exact sum of members' round scores per group, ranked across groups.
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
  SELECT s.userId, s.roundId,
         CASE WHEN s.s = 0 OR s.w = 0 THEN 0.0
              ELSE (CAST(s.s AS DOUBLE) / CAST(s.w AS DOUBLE)) * r.roundScoreBonus END AS roundScore
  FROM sums s JOIN quiz_rounds r ON r.roundId = s.roundId
), members AS (
  SELECT u.groupId, k.roundScore
  FROM scored k JOIN quiz_users u ON u.userId = k.userId JOIN quiz_groups g ON g.groupId = u.groupId
), totals AS (
  SELECT groupId,
         CAST(coalesce(sum(CAST(round(round(roundScore, 6) * 1000000) AS BIGINT)), 0) AS DOUBLE) / 1000000 AS groupScore
  FROM members GROUP BY groupId
)
SELECT groupId, groupScore,
       CAST(rank() OVER (ORDER BY round(groupScore, 6) DESC NULLS LAST) AS INTEGER) AS rank
FROM totals
