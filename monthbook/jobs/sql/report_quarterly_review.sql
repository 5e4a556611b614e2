SELECT fiscal_period, feed_year, feed_month, 'Q' || quarter(report_month) AS calendar_quarter, mfr_name, partner, pn,
       access_country_name, requested_language, program, label_list, supcean, model_no, category, business_unit,
       product_id, impressions, viewport, interactions, interacted, video_play, feature_zoom, feature_hover,
       gallery_zoom, gallery_hover, hotspot_interactions, interactions_360, comptable_interactions
FROM inline_fact AS f
JOIN {{calendar}} USING (report_month)
LEFT JOIN (FROM code_maps WHERE map_name = 'catalog') AS c ON c.map_key IS NOT DISTINCT FROM f.pn
WHERE feed = 'review' AND NOT starts_with(partner, '1Works') AND access_country_name IN ('USA', 'Canada')
