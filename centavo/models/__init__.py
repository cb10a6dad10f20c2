"""Statistical models of the transactions, fitted and applied with DataFrame aggregations."""
