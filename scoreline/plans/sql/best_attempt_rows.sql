-- Best attempt row per user and activity: highest score, then newest; ties keep the largest approved.
SELECT userId, activityId, scoreOfAccuracy, answerDatetime, approved
FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, activityId
                               ORDER BY scoreOfAccuracy DESC NULLS LAST, answerDatetime DESC NULLS LAST,
                                        approved DESC NULLS LAST) AS rn
  FROM quiz_answers
) WHERE rn = 1
