"""Models trained on the curated data. Each is fitted on one DataFrame and scores another."""
