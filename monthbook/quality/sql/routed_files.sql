-- The extracts that the monthly run expects in the landing area.
SELECT unnest(['ecomm.tsv', 'ar_url.tsv', 'publisher.tsv', 'store_reviews.tsv', 'shop_in_shop.tsv', 'banner_a.tsv',
               'banner_b.tsv', 'banner_c.tsv', 'feature_icons.tsv']) AS file_name
