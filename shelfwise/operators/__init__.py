"""Reusable DataFrame building blocks for the catalogue reports and stages."""
