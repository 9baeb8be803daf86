"""Column expressions: text cleansing, codes, dates, amounts.  All are built-in Spark expressions."""
