"""Models trained on the history table to impute missing values and select what to review."""
