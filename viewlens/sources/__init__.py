"""Readers of the landing tables and raw dumps, and writers of results and the run ledger."""
