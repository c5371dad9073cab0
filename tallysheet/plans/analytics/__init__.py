"""Breakdowns of hours by batch, client, industry, activity and month."""
