"""DataFrame -> DataFrame operators: bid cleaning, the star build, document parsing, dense
numbering and quality checks."""
