"""Reusable DataFrame operators: cleaning statistics, medians, lookups,
running totals, latest-version selection and graph components."""
