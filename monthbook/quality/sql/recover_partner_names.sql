WITH flagged AS (
    SELECT subscriber_id, count(*) AS flagged_rows, sum(logos_served)::BIGINT AS flagged_traffic
    FROM (FROM {{audit_ecommerce_partners}} UNION ALL FROM {{audit_campaign_partners}})
    WHERE subscriber_id IS NOT NULL
    GROUP BY ALL
), evidence AS (
    SELECT subscriber_id, partner, count(*) AS support, count(*) OVER (PARTITION BY subscriber_id) AS names
    FROM (SELECT subscriber_id, partner FROM ecomm_fact
          UNION ALL SELECT subscriber_id, partner FROM campaign_fact WHERE feed = 'trend')
    WHERE partner IS NOT NULL
    GROUP BY subscriber_id, partner
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY support DESC, partner) = 1
)
SELECT flagged.*, coalesce(names, 0) AS names_seen, partner AS proposed_partner, coalesce(support, 0) AS supporting_rows
FROM flagged
LEFT JOIN evidence USING (subscriber_id)
