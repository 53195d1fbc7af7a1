"""Reusable DataFrame operators: cleaning rules, key handling, grouping helpers."""
