"""Column expressions: text cleaning, address parts, date parsing, message codecs."""
