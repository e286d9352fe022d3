"""Rollups outside the standard hierarchy: alternative averages, calendars, scopes and summaries."""
