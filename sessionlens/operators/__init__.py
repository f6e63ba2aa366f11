"""DataFrame operators: line parsing, table builders and analyses."""
