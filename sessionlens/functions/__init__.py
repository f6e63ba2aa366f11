"""Column expressions: parsing, labelling and arithmetic helpers."""
