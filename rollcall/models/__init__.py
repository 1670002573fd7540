"""Models trained on ballots and titles: member positions, clusters, topics and predictions."""
