"""Domain plans: DataFrame-to-DataFrame functions over the service tables."""
