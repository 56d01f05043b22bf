-- The facts of the batches that a backfill runs.
SELECT fact_date, client_id, discount_code, show_name, revenue, order_count,
    new_orders, lapsed_orders, active_orders, impressions, batch_id
FROM feed_facts SEMI JOIN due_batches USING (client_id, batch_id)
