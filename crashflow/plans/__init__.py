"""The named jobs, each a function of (spark, folder holding the tables) that returns a DataFrame."""
