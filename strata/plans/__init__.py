"""Jobs and reports composed from the operators: silver, gold, reports, quality, shop analytics."""
