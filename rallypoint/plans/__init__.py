"""Plans: the cleaning and merge pipeline, exploration, cohort reports and ratings."""
