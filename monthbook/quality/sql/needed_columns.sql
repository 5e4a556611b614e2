-- The columns that the reports need of each extract.
SELECT extract, unnest(string_split_regex(names, '\s+')) AS column_name FROM (VALUES
    ('ecomm.tsv', 'program fiscal_year fiscal_quarter partner subscriber_id lcid cross_sell_mfr level_1 level_2 level_3
                   level_4 action_context logos_served hover_impression hover_rate view_details add_to_cart
                   add_to_cart_qty add_to_cart_qty_base'),
    ('injection_url.tsv', 'mfr_name sponsor pn access_country_name requested_language partner url template_name inj'),
    ('inline.tsv', 'mfr_name pn partner program access_country_name requested_language impressions viewport
                    interactions interacted'),
    ('injected.tsv', 'feed_month mfr_name pn partner access_country_name requested_language impressions viewport
                      interactions url'),
    ('ar.tsv', 'feed_month mfr_name pn supplied_pn access_country_name requested_language partner action_name asset
                program page_block mobile interactions viewport_all'),
    ('review.tsv', 'feed_year feed_month mfr_name partner pn access_country_name requested_language program label_list
                    supcean product_id impressions viewport interactions interacted video_play feature_zoom
                    feature_hover gallery_zoom gallery_hover hotspot_interactions interactions_360
                    comptable_interactions'),
    ('device.tsv', 'feed_month program access_country_name requested_language partner skey mfr_name pn cross_sell_mfr
                    cross_sell_pn title price impression interaction viewport view_details add_to_cart'),
    ('console.tsv', 'program feed_month mfr_name partner pn access_country_name requested_language impression
                     interaction hover_impression view_details add_to_cart'),
    ('os.tsv', 'feed_month program access_country_name requested_language partner mfr_name pn action_context
                impression interaction viewport hover_impression click tab_navitation feature_click'),
    ('trend.tsv', 'subscriber_id partner registered_country registered_url country campaign_name banner_size
                   language_name campaign_impressions click_through contact_us buy_now click_within'),
    ('asset.tsv', 'download_type asset partner parent_topic_name topic_name topic_source level2_name event_count'),
    ('gated.tsv', 'topic_id topic_name country language_name partner download'),
    ('ar_url.tsv', 'pn partner url'),
    ('publisher.tsv', 'feed_month fiscal_year partner pn access_country_name impressions interactions'),
    ('store_reviews.tsv', 'feed_month fiscal_year partner pn requested_language review_impressions review_clicks'),
    ('shop_in_shop.tsv', 'feed_month feed_year partner page visits'),
    ('feature_icons.tsv', 'feed_month feed_year partner pn icon icon_hover icon_click'),
    ('product_finder.tsv', 'feed_month feed_year subscriber_id partner country finder_action finder_steps
                            steps_selected conversion_mfr conversion_pn event_count'),
    ('banner_a.tsv', 'feed_month fiscal_year mfr_name pn partner access_country_name inj'),
    ('banner_b.tsv', 'feed_month fiscal_year mfr_name pn partner access_country_name inj'),
    ('banner_c.tsv', 'feed_month fiscal_year mfr_name pn partner access_country_name inj')
) AS extracts(extract, names)
