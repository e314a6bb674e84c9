"""Jobs that train models on the tables. All results are deterministic."""
