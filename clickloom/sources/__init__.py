"""Log readers and output storage for restartable jobs."""
