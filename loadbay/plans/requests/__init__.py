"""City service request jobs over a stored table, which may contain duplicates, and an update feed."""
