"""Column expressions shared by all jobs. They use only Spark built-ins, avoiding Python UDF serialization."""
