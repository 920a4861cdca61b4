"""Reports on the records a run retained and dropped, and on the quality of its output."""
