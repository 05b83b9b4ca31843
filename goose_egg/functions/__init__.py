"""Domain rules as native column expressions, with no shuffles or Python UDFs."""
