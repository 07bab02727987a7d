"""strata: research papers to embedded chunks, and the reports on the lake that holds them, on Spark."""
