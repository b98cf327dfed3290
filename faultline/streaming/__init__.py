"""Continuous jobs: streaming cleaning, alerting and hourly counts, and the keyed upsert
sink they share with batch-by-batch merges."""
