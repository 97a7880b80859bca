"""Reports on traffic, latency, reliability and clients."""
