"""Predictive models, each trained on data before a cutoff and scored on data after it."""
