"""The star schema and the transformations that build its dimensions and facts from staging rows."""
