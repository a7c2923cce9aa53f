"""Column functions: array sizes, integral-text and time parsing, Python literal to JSON."""
