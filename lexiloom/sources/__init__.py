"""Reading and validating inputs, and storing results."""
