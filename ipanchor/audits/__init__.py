"""Data quality audits of the inputs: the feed, the blocklists and the dictionaries."""
