"""Published queries and jobs: operators wired to the delivered tables."""
