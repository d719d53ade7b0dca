"""Reusable DataFrame operators: positions, splits, blocks, feature indexes,
model fitting, metrics and tuning."""
