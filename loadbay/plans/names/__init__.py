"""Jobs and reports for given-name counts, delivered by registries as files of name, gender and count."""
