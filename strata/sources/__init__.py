"""Reading feeds and tables, and writing them back safely."""
