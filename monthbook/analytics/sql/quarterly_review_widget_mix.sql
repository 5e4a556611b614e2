WITH uses AS (
    SELECT (fiscal_period // 100 - (fiscal_period % 100 <= 6)::INT)::INT AS calendar_year, calendar_quarter,
           business_unit, widget, coalesce(sum(used), 0)::BIGINT AS uses,
           coalesce(sum(impressions), 0)::BIGINT AS impressions
    FROM {{report_quarterly_review}}
    UNPIVOT INCLUDE NULLS (used FOR widget IN (video_play, feature_zoom, feature_hover, gallery_zoom, gallery_hover,
                                               hotspot_interactions, interactions_360, comptable_interactions))
    GROUP BY ALL
)
SELECT *, 1000 * uses / nullif(impressions, 0) AS uses_per_thousand,
       uses / nullif(sum(uses) OVER (PARTITION BY calendar_year, calendar_quarter, business_unit), 0) AS widget_share
FROM uses
