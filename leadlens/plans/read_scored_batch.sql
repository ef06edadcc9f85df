-- The scored batch as stored, every row and value unchanged.
SELECT fullVisitorId, session_count, total_pageviews, total_minutes_on_site, unique_products_viewed,
       product_detail_views, add_to_cart_events, checkout_initiations, raw_score, propensity_score,
       score_decile, activation_tier, last_visit_unixts
FROM scored_visitors
