"""DataFrame-to-DataFrame transforms; none creates a session or changes its settings."""
