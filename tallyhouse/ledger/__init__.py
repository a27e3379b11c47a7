"""Append, correct, aggregate and replay signed postings in the typed ledger."""
