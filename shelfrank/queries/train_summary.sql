-- The train rows by membership level and category; an example of a script for an experiment's views.

CREATE OR REPLACE TEMPORARY VIEW train_visits AS
SELECT user_id, item_id, coalesce(category, '?') AS category, count(*) AS events, count_if(label = 1) AS purchases
FROM train_events
GROUP BY 1, 2, 3;

-- One row per user and category, so that a user's age counts once and a busy user stays small.
CREATE OR REPLACE TEMPORARY VIEW train_tastes AS
SELECT user_id, visits.category, sum(events) AS events, sum(purchases) AS purchases,
       sum(events * avg_price) AS price_sum, sum(events) FILTER (WHERE avg_price IS NOT NULL) AS priced,
       sum(events * ip_interaction_rate) AS rate_sum,
       sum(events) FILTER (WHERE ip_interaction_rate IS NOT NULL) AS rated
FROM train_visits AS visits
JOIN (SELECT /*+ REBALANCE */ * FROM item_rollups JOIN item_profile USING (item_id)) USING (item_id)
GROUP BY 1, 2;

SELECT coalesce(max_level, 0) AS max_level, category, sum(events) AS events, sum(purchases) AS purchases,
       count(*) AS users, avg(up_age) AS mean_age, sum(price_sum) / sum(priced) AS mean_price,
       sum(rate_sum) / sum(rated) AS mean_interaction_rate
FROM train_tastes JOIN user_rollups USING (user_id) JOIN user_profile USING (user_id)
GROUP BY 1, 2;
