"""Jobs and reports, each a function of (spark, lake_dir) returning a DataFrame."""
