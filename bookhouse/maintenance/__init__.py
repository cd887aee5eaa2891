"""Jobs that update stored tables incrementally or process the raw history."""
