"""Jobs: each reads the raw tables of a landing folder, runs operators and persists results."""
