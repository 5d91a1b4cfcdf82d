"""Column expressions for JSON access, epoch arithmetic, distances and message formats."""
