"""Jobs: the medallion chain and the batch and streaming queries built on it."""
