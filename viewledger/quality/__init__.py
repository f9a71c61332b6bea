"""Data quality checks and repairs for warehouse rows that would distort rankings."""
