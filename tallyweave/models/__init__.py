"""Machine learning models trained on word counts, friend lists, points and student scores."""
