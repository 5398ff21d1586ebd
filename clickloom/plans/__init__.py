"""Feature recipes and restartable jobs for the impression log, composed from the operators."""
