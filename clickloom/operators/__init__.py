"""Generic DataFrame operators, parameterized by column name and free of ad-specific logic."""
