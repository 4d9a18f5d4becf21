"""Jobs defined in JSON files as stages of join and merge steps over named tables."""
