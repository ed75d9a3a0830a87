"""Reusable DataFrame operators: temporal matching, key joins, row operators and verdicts."""
