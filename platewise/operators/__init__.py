"""Reusable DataFrame operators: named quality rules, skew-safe per-key
selection, size-checked reference joins, change-feed merging, exact
distributed ranks and medians, and evaluating expensive columns once."""
