SELECT * EXCLUDE (impressions) FROM default_range_rows WHERE client_id <> 'adscribe'
