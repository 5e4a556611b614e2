-- Each content partner's known type and its part in training and testing.
SELECT partner, count(*) AS feed_rows, known_type,
       CASE WHEN known_type IS NULL THEN 'unlabelled' WHEN length(partner) % 5 = 0 THEN 'test' ELSE 'train' END AS split
FROM inline_fact
LEFT JOIN (
    SELECT partner, min(partner_type) AS known_type
    FROM partner_map GROUP BY ALL HAVING count(DISTINCT partner_type) = 1
) USING (partner)
WHERE partner IS NOT NULL
GROUP BY partner, known_type
