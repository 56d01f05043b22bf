SELECT
    batch_id,
    'ADSCRIBE_MISSING_CANONICAL_DATE' AS reason,
    coalesce(array_to_string(headers, '|'), '') AS header_text,
    coalesce(array_to_string([coalesce(cell, '') FOR cell IN cells], '|'), '') AS cell_text
FROM ad_spots
WHERE fact_date IS NULL
