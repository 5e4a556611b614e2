WITH RECURSIVE named AS (
    SELECT * FROM (SELECT partner, subscriber_id FROM ecomm_fact
                   UNION ALL SELECT partner, subscriber_id FROM campaign_fact)
    WHERE partner IS NOT NULL
), pairs AS (
    SELECT DISTINCT * FROM named
), reach(partner, other) AS (
    SELECT partner, partner FROM pairs
    UNION
    SELECT r.partner, b.partner
    FROM reach AS r JOIN pairs AS a ON a.partner = r.other JOIN pairs AS b ON b.subscriber_id = a.subscriber_id
), names AS (
    SELECT partner, count(*) AS feed_rows FROM named GROUP BY ALL
)
SELECT r.partner, own.feed_rows, first(r.other ORDER BY member.feed_rows DESC, r.other) AS group_name,
       count(DISTINCT r.other) AS group_names, count(DISTINCT p.subscriber_id) AS group_subscribers
FROM reach AS r
JOIN names AS own ON own.partner = r.partner
JOIN names AS member ON member.partner = r.other
JOIN pairs AS p ON p.partner = r.other
GROUP BY r.partner, own.feed_rows
