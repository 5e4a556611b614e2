SELECT * EXCLUDE (is_late) FROM {{enriched_inline_content}}
