"""Daily reports at world, country, state and county level."""
