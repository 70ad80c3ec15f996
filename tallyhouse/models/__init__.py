"""Statistical models fitted to the stored election results."""
