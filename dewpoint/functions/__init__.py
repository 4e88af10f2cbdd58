"""Column expressions for time arithmetic, validation rules and JSON message formats."""
