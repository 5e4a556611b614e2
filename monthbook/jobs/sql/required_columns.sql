-- The header names without which a piece of an extract is refused.
SELECT * FROM (VALUES
    ('ecomm.tsv', ['Program', 'FiscalYear', 'FiscalQuarter', 'partner', 'SubscriberId', 'Lcid',
                   'CrossSell_Manufacturer', 'Level_1', 'Level_2', 'Level_3', 'Level_4', 'ActionContext',
                   'Logos_served', 'Hover_impression', 'Hover_rate', 'View_details', 'Add_to_cart',
                   'Add_to_cart_qty', 'Add_to_cart_qty_base']),
    ('ar_url.tsv', ['pn', 'partner', 'Url']),
    ('product_finder.tsv', ['month', 'yr', 'subscriberid', 'partner', 'Country', 'Action', 'Steps', 'Steps_selected',
                            'Conversion_MFR', 'Conversion_PN', 'EventCount']),
    ('feature_icons.tsv', ['mobile'])
) AS files(file_name, required)
