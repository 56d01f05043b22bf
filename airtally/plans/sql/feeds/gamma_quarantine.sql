SELECT batch_id, reason, id, sale_date, value_eur, item_id, units, code FROM gamma_copies WHERE reason IS NOT NULL
