WITH timed AS (
    SELECT DISTINCT activityId, userId, scoreOfAccuracy + 0 AS score, answerDatetime, approved
    FROM quiz_answers WHERE answerDatetime IS NOT NULL
), marked AS (
    SELECT *, COALESCE(answerDatetime - LAG(answerDatetime) OVER w > INTERVAL 30 MINUTE, TRUE) AS opens
    FROM timed WINDOW w AS (PARTITION BY userId ORDER BY answerDatetime)
), numbered AS (
    SELECT *, SUM(opens::INT) OVER (PARTITION BY userId ORDER BY answerDatetime RANGE UNBOUNDED PRECEDING) AS sitting FROM marked
)
SELECT userId, MIN(answerDatetime) AS session_start, MAX(answerDatetime) AS session_end,
    COUNT(*) AS answers, COUNT(DISTINCT activityId) AS activities
FROM numbered GROUP BY userId, sitting
