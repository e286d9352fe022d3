"""Sources and sinks: input tables, maintained tables, landing directories and CSV."""
