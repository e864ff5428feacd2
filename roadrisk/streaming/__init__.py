"""Building blocks for streaming jobs: message logs, sinks, buffers and counters."""
