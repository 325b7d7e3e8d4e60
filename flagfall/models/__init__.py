"""Trip and demand models. Each aggregates trips to sums or counts first and trains on the aggregates."""
