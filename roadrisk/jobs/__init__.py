"""Complete jobs. Each reads its inputs, does its work and leaves its results on shared storage."""
