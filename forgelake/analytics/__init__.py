"""Analytics on actor, repository and site-wide activity."""
