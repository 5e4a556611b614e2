"""Report definitions: feeds, rules, layouts and histories. Nothing here writes data or reads the system clock."""
