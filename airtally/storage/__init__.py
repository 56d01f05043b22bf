"""Storage layer for the outputs: snapshots, curated history, quarantine, gold tables, ledger and notices."""
