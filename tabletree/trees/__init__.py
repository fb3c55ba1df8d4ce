"""Decision tree training, tuning, scoring and inspection. A tree is stored as a table with one row per node."""
