-- Violations per rule: primary-key duplicates, nulls, orphans and over-long text.
SELECT 'pk' AS rule, 'quiz_groups' AS table_name, 'groupId' AS column_name,
       coalesce((SELECT sum(c) FROM (SELECT count(*) c FROM quiz_groups WHERE groupId IS NOT NULL GROUP BY groupId HAVING count(*) > 1)), 0) AS violations
UNION ALL SELECT 'pk', 'quiz_users', 'userId',
       coalesce((SELECT sum(c) FROM (SELECT count(*) c FROM quiz_users WHERE userId IS NOT NULL GROUP BY userId HAVING count(*) > 1)), 0)
UNION ALL SELECT 'pk', 'quiz_rounds', 'roundId',
       coalesce((SELECT sum(c) FROM (SELECT count(*) c FROM quiz_rounds WHERE roundId IS NOT NULL GROUP BY roundId HAVING count(*) > 1)), 0)
UNION ALL SELECT 'pk', 'quiz_activities', 'activityId',
       coalesce((SELECT sum(c) FROM (SELECT count(*) c FROM quiz_activities WHERE activityId IS NOT NULL GROUP BY activityId HAVING count(*) > 1)), 0)
UNION ALL SELECT 'not_null', 'quiz_groups', 'groupId', (SELECT count(*) FROM quiz_groups WHERE groupId IS NULL)
UNION ALL SELECT 'not_null', 'quiz_users', 'userId', (SELECT count(*) FROM quiz_users WHERE userId IS NULL)
UNION ALL SELECT 'not_null', 'quiz_rounds', 'roundId', (SELECT count(*) FROM quiz_rounds WHERE roundId IS NULL)
UNION ALL SELECT 'not_null', 'quiz_activities', 'activityId', (SELECT count(*) FROM quiz_activities WHERE activityId IS NULL)
UNION ALL SELECT 'not_null', 'quiz_users', 'groupId', (SELECT count(*) FROM quiz_users WHERE groupId IS NULL)
UNION ALL SELECT 'not_null', 'quiz_activities', 'roundId', (SELECT count(*) FROM quiz_activities WHERE roundId IS NULL)
UNION ALL SELECT 'not_null', 'quiz_answers', 'activityId', (SELECT count(*) FROM quiz_answers WHERE activityId IS NULL)
UNION ALL SELECT 'not_null', 'quiz_answers', 'userId', (SELECT count(*) FROM quiz_answers WHERE userId IS NULL)
UNION ALL SELECT 'fk', 'quiz_users', 'groupId',
       (SELECT count(*) FROM quiz_users c WHERE c.groupId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM quiz_groups p WHERE p.groupId = c.groupId))
UNION ALL SELECT 'fk', 'quiz_activities', 'roundId',
       (SELECT count(*) FROM quiz_activities c WHERE c.roundId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM quiz_rounds p WHERE p.roundId = c.roundId))
UNION ALL SELECT 'fk', 'quiz_answers', 'activityId',
       (SELECT count(*) FROM quiz_answers c WHERE c.activityId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM quiz_activities p WHERE p.activityId = c.activityId))
UNION ALL SELECT 'fk', 'quiz_answers', 'userId',
       (SELECT count(*) FROM quiz_answers c WHERE c.userId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM quiz_users p WHERE p.userId = c.userId))
UNION ALL SELECT 'length', 'quiz_groups', 'groupName', (SELECT count(*) FROM quiz_groups WHERE length(groupName) > 300)
UNION ALL SELECT 'length', 'quiz_users', 'userName', (SELECT count(*) FROM quiz_users WHERE length(userName) > 300)
UNION ALL SELECT 'length', 'quiz_users', 'image', (SELECT count(*) FROM quiz_users WHERE length(image) > 300)
UNION ALL SELECT 'length', 'quiz_rounds', 'roundName', (SELECT count(*) FROM quiz_rounds WHERE length(roundName) > 300)
UNION ALL SELECT 'length', 'quiz_answers', 'approved', (SELECT count(*) FROM quiz_answers WHERE length(approved) > 5)
