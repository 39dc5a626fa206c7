-- Corrected community score at each of the 52 week-ends of the scoring year:
-- year = week-end minus 364 days .. week-end, week = week-end minus 6 days .. week-end.
WITH weeks AS (
    SELECT k, CAST(DATE '2019-08-25' - CAST(7 * k AS INTEGER) AS DATE) AS e FROM range(52) t(k)
),
live AS (SELECT * FROM posts WHERE state IS NOT NULL AND state <> -20),
band AS (
    SELECT user_id, user_name, level, followers,
           CAST(CASE WHEN followers IS NULL THEN 1 WHEN followers < 500 THEN 1 WHEN followers < 1000 THEN 10
                     WHEN followers < 5000 THEN 20 WHEN followers < 10000 THEN 30 WHEN followers < 50000 THEN 50
                     WHEN followers < 100000 THEN 60 WHEN followers < 250000 THEN 70 WHEN followers < 500000 THEN 80
                     WHEN followers < 1000000 THEN 90 ELSE 100 END AS INTEGER) AS follower_points
    FROM user_levels
    WHERE snapshot_date = DATE '2019-08-19' AND user_id IN (SELECT author_id FROM live)
),
spine AS (SELECT b.*, w.k, w.e FROM band b, weeks w),
activity AS (
    SELECT p.author_id AS user_id, w.k,
           COUNT(*) FILTER (WHERE p.unmark = 1 AND p.post_date >= w.e - 6) AS week_posts,
           COUNT(*) FILTER (WHERE p.unmark = 1) AS year_posts,
           COUNT(*) FILTER (WHERE p.unmark = 1 AND p.hashtag_type = 'operation') AS campaign_posts,
           CAST(SUM(COALESCE(p.internal_shares, 0) + COALESCE(p.external_shares, 0)) AS BIGINT) AS shares_received,
           CAST(SUM(COALESCE(p.likes, 0)) AS BIGINT) AS likes_received,
           CAST(SUM(COALESCE(p.comments, 0)) AS BIGINT) AS comments_received,
           CAST(SUM(COALESCE(p.favorites, 0)) AS BIGINT) AS bookmarks_received
    FROM live p JOIN weeks w ON p.post_date BETWEEN w.e - 364 AND w.e
    GROUP BY 1, 2
),
sent_comments AS (
    SELECT c.author_id AS user_id, w.k, COUNT(*) AS n
    FROM (SELECT author_id, CAST(make_timestamp(('0x' || substr(comment_id, 1, 8))::BIGINT * 1000000) AS DATE) AS d
          FROM comments
          WHERE snapshot_date = DATE '2019-08-28' AND target_type = 'entry'
            AND regexp_matches(comment_id, '^[0-9a-fA-F]{8}')) c
    JOIN weeks w ON c.d BETWEEN w.e - 364 AND w.e
    GROUP BY 1, 2
),
reacted AS (
    SELECT user_id, kind, target_type, like_count, CAST(created_ts AS DATE) AS d
    FROM reactions WHERE snapshot_date = DATE '2019-08-28' AND created_ts IS NOT NULL
),
marks AS (
    SELECT r.user_id, w.k, COUNT(*) AS n FROM reacted r JOIN weeks w ON r.d BETWEEN w.e - 364 AND w.e
    WHERE r.kind = 'bookmark' AND r.target_type = 'entry' GROUP BY 1, 2
),
sent_likes AS (
    SELECT r.user_id, w.k, CAST(SUM(r.like_count) AS BIGINT) AS n FROM reacted r JOIN weeks w ON r.d BETWEEN w.e - 364 AND w.e
    WHERE r.kind = 'like' AND r.target_type = 'Entry' GROUP BY 1, 2
),
hot AS (
    SELECT h.user_id, w.k, COUNT(*) AS n FROM post_honors h JOIN weeks w ON h.honor_date BETWEEN w.e - 364 AND w.e
    WHERE h.snapshot_date = DATE '2019-08-28' AND h.kind = 'hot' AND h.state >= 0 GROUP BY 1, 2
),
best AS (
    SELECT h.user_id, w.k, COUNT(*) AS n FROM post_honors h JOIN weeks w ON CAST(h.honor_ts AS DATE) BETWEEN w.e - 364 AND w.e
    WHERE h.snapshot_date = DATE '2019-08-28' AND h.kind = 'featured' GROUP BY 1, 2
),
punished AS (
    SELECT user_id, COUNT(*) AS n FROM reports
    WHERE snapshot_date = DATE '2019-08-28' AND decision = 'punish' GROUP BY 1
),
verified AS (
    SELECT v.user_id, w.k, COUNT(v.verification_id) AS n
    FROM verifications v
    JOIN weeks w ON CAST(make_timestamp((v.passed_ms // 1000) * 1000000) AS DATE) BETWEEN w.e - 364 AND w.e
    WHERE v.snapshot_date = DATE '2019-08-28' AND v.state = 20 AND v.subtype_id <> '5c8f3a107b92000000000005'
      AND v.passed_ms IS NOT NULL
    GROUP BY 1, 2
),
bad AS (
    SELECT p.author_id AS user_id, w.k, COUNT(*) AS n
    FROM posts p
    JOIN weeks w ON p.post_date BETWEEN w.e - 364 AND w.e
    JOIN post_tags t ON t.entity_id = p.post_id AND t.label_id IN (37, 59, 322, 386, 388, 389, 417)
    GROUP BY 1, 2
),
features AS (
    SELECT s.user_id, s.user_name, s.level, s.followers, s.follower_points, s.e,
           COALESCE(a.week_posts, 0) AS week_posts,
           LEAST(COALESCE(a.year_posts, 0), 3000) AS year_posts,
           LEAST(COALESCE(a.campaign_posts, 0), 400) AS campaign_posts,
           COALESCE(a.shares_received, 0) AS shares_received,
           COALESCE(a.likes_received, 0) AS likes_received,
           COALESCE(a.comments_received, 0) AS comments_received,
           COALESCE(a.bookmarks_received, 0) AS bookmarks_received,
           COALESCE(sc.n, 0) AS comments_sent,
           COALESCE(mk.n, 0) AS bookmarks_made,
           LEAST(COALESCE(sl.n, 0), 253509) AS likes_sent,
           COALESCE(h.n, 0) AS hot,
           COALESCE(bt.n, 0) AS featured,
           COALESCE(pu.n, 0) AS punishments,
           COALESCE(v.n, 0) AS verifications,
           COALESCE(bd.n, 0) AS bad_labels,
           CASE WHEN COALESCE(a.week_posts, 0) = 0 THEN -10 ELSE 0 END AS inactivity_penalty
    FROM spine s
    LEFT JOIN activity a ON a.user_id = s.user_id AND a.k = s.k
    LEFT JOIN sent_comments sc ON sc.user_id = s.user_id AND sc.k = s.k
    LEFT JOIN marks mk ON mk.user_id = s.user_id AND mk.k = s.k
    LEFT JOIN sent_likes sl ON sl.user_id = s.user_id AND sl.k = s.k
    LEFT JOIN hot h ON h.user_id = s.user_id AND h.k = s.k
    LEFT JOIN best bt ON bt.user_id = s.user_id AND bt.k = s.k
    LEFT JOIN punished pu ON pu.user_id = s.user_id
    LEFT JOIN verified v ON v.user_id = s.user_id AND v.k = s.k
    LEFT JOIN bad bd ON bd.user_id = s.user_id AND bd.k = s.k
)
SELECT user_id, user_name, level, followers, e AS week_end,
       follower_points * 0.3::DOUBLE
         + (shares_received * 2 + likes_received + comments_received * 2 + bookmarks_received * 3
            + comments_sent + likes_sent + bookmarks_made) / 2943866.0::DOUBLE * 40.0::DOUBLE
         + (-(bad_labels * 10 + punishments * 300)) / 36090.0::DOUBLE * 60.0::DOUBLE
         + (hot * 50 + featured * 300 + year_posts + campaign_posts * 5) / 43460.0::DOUBLE * 60.0::DOUBLE
         + verifications * 33 * 0.1::DOUBLE
         + inactivity_penalty AS score,
       week_posts, year_posts
FROM features
