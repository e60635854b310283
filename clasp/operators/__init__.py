"""DataFrame -> DataFrame steps: validation, models, reports and history upkeep."""
