"""The pending inventory report and a comparison of its two editions."""
