"""Inventory queries for shelf stock, dock stock, the storage hierarchy and stock moves."""
