"""DataFrame operators: validation, quarantine, merge, history, star schema, checks and reports."""
