"""Supply and demand queries for diagnosing and resolving blocked shipments.

These queries always use corrected figures, since double-counted demand or inflated dock stock
would give misleading results.
"""
