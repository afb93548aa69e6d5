"""Revenue and fraud reports built on the star schema."""
