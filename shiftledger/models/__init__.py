"""Statistical models. State that scales with machine or worker count is stored in tables."""
