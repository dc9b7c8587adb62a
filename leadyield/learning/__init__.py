"""Models fitted with MLlib. Each job saves its model and scores with the saved copy."""
