"""Data-quality checks for deliveries, staging rows and the star schema."""
