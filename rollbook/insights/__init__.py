"""Analytics jobs for learner progress and question performance."""
