"""Column-level helpers shared by the operators: quoting, missing values, p-values, ranks."""
