"""Business reports on the source files and the mart."""
