"""Reusable DataFrame operators: bounded broadcast lookups, rankings, checks, statistics and staging."""
