-- Activity contributions to each user's round score, with the round's bonus.
SELECT b.userId, b.activityId, a.roundId, r.roundName, r.roundScoreBonus,
       b.best * a.activityWeight AS activityScore, a.activityWeight
FROM (SELECT userId, activityId, max(scoreOfAccuracy) AS best FROM quiz_answers GROUP BY userId, activityId) b
JOIN quiz_activities a ON a.activityId = b.activityId
JOIN quiz_rounds r ON r.roundId = a.roundId
