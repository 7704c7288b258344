"""Food orders, which land as text files with one comma-separated order per line."""
