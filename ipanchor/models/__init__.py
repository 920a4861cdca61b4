"""Models trained on the feed to detect cases that manually maintained rules and lists miss."""
