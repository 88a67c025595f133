"""Reading the banking tables and writing reports and tables."""
