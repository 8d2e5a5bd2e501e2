-- Posts delivered more than once.
SELECT post_id, any_value(route) AS route, any_value(posted_at) AS posted_at,
       count(*) AS deliveries
FROM form_posts GROUP BY post_id HAVING count(*) > 1
