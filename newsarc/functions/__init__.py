"""Column functions shared by the analyses."""
