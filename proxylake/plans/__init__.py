"""The warehouse layers: staging, the four marts, publishing and the dashboard."""
