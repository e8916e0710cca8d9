"""Column expressions for packed timestamps, labels, encoders, scores and text formats."""
