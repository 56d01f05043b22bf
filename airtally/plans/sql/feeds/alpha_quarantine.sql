SELECT batch_id, 'ALPHA_CODE_OR_DATA_INVALID' AS reason, order_id, code, order_date, subtotal_price, note
FROM alpha_verdicts
WHERE NOT accepted
