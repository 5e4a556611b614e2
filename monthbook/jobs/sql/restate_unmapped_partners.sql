SELECT file_id, line_no, fiscal_period, h.partner, total_revenue, h.partner_type AS old_partner_type,
       IF(coalesce(h.partner_type, 'Unmapped') = 'Unmapped', coalesce(m.present_type, h.partner_type), h.partner_type)
           AS partner_type,
       coalesce(h.partner_type, 'Unmapped') = 'Unmapped' AND m.present_type IS NOT NULL
           AND m.present_type IS DISTINCT FROM h.partner_type AS changed
FROM {{import_master_history}} AS h
LEFT JOIN (SELECT partner, min(partner_type) AS present_type
           FROM partner_map GROUP BY ALL HAVING count(DISTINCT partner_type) = 1) AS m ON m.partner = h.partner
