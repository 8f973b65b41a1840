"""Record linkage jobs that find records belonging to the same person or case."""
