"""Jobs that profile columns, class distributions and pump locations."""
