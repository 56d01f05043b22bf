-- The ledger entries that count, with their partner hashes as JSON.
SELECT *, if(json_valid(processed_with), processed_with, '{}')::JSON AS partners
FROM ledger_entries
WHERE run_status = 'SUCCESS'
