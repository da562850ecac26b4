-- Answers with exact repeated rows collapsed.
SELECT DISTINCT activityId, userId, scoreOfAccuracy, answerDatetime, approved FROM quiz_answers
