-- The held-out clicks of each campaign and banner size, and the overall rate of the months before them.
WITH usable AS (
    SELECT *, date_diff('month', report_month, max(report_month) OVER ()) < 3 AS held_out
    FROM campaign_fact
    WHERE feed = 'trend' AND campaign_impressions > 0 AND click_through BETWEEN 0 AND campaign_impressions
)
SELECT campaign_name, banner_size, sum(campaign_impressions) AS impressions, sum(click_through) AS click_throughs,
       (SELECT sum(click_through) / sum(campaign_impressions) FROM usable WHERE NOT held_out) AS overall_rate
FROM usable
WHERE held_out
GROUP BY campaign_name, banner_size
