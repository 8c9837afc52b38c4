"""Data quality checks: referential integrity, reconciliation and silently dropped shipments."""
