"""Jobs over a folder of cohort tables: each takes (spark, folder) and returns a DataFrame."""
