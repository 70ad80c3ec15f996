"""Reports on parties, contests, party lists and candidates."""
