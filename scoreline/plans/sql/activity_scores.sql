-- Weighted best attempt per user and answered, known activity.
SELECT b.userId, b.activityId, a.roundId, b.best * a.activityWeight AS activityScore, a.activityWeight
FROM (SELECT userId, activityId, max(scoreOfAccuracy) AS best FROM quiz_answers GROUP BY userId, activityId) b
JOIN quiz_activities a ON a.activityId = b.activityId
