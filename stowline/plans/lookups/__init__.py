"""Small drill-down queries that each isolate one rule or join of the report.

They use the same expressions as the report, so staff can trace an unexpected value step by step.
"""
