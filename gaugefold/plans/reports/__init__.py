"""Reports for capacity planners and operators: peaks, trends and distributions."""
