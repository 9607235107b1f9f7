WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
 v AS (SELECT * FROM e WHERE event_type = 'view'),
 c AS (SELECT v.user_id, v.ts AS viewed, e.ts FROM v JOIN e ON e.user_id = v.user_id AND e.event_type = 'click' AND e.ts > v.ts AND e.ts <= v.ts + INTERVAL 24 HOUR),
 p AS (SELECT c.user_id, c.viewed FROM c JOIN e ON e.user_id = c.user_id AND e.event_type = 'purchase' AND e.ts > c.ts AND e.ts <= c.viewed + INTERVAL 24 HOUR),
 reached AS (
  SELECT ts::date AS d, 1 AS n, user_id FROM v UNION SELECT viewed::date, 2, user_id FROM c UNION SELECT viewed::date, 3, user_id FROM p
 )
SELECT d AS funnel_day, s.n AS step_number, s.t AS event_type, count(reached.user_id) AS users
FROM (SELECT DISTINCT ts::date AS d FROM v) CROSS JOIN (VALUES (1, 'view'), (2, 'click'), (3, 'purchase')) s(n, t) LEFT JOIN reached USING (d, n) GROUP BY ALL
