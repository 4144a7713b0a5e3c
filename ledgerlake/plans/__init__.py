"""Warehouse jobs (bronze, silver, gold), reports, audits and analyses."""
