"""Shipments pending review, facility coverage and backlog summaries."""
