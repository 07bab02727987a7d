"""Lake tables, search feeds and landed documents."""
