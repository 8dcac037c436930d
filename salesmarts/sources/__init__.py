"""Reading, landing, appending and publishing tables."""
