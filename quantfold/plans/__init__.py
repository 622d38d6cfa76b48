"""Ready-made jobs: each reads a folder of raw tables and returns one result DataFrame."""
