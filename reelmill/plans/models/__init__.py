"""Models that impute missing catalog values and find structure in the data. Each logs its evaluation metrics."""
