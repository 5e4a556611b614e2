SELECT c.fiscal_period, partner, subscriber_id, logos_served
FROM ecomm_fact
JOIN {{calendar}} AS c USING (report_month)
WHERE partner IS NULL AND logos_served > 1000
  AND coalesce(subscriber_id NOT IN ('f00d0001', 'f00d0002', 'f00d0003'), true)
