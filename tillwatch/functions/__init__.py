"""Column expressions for business rules, value validation, parsing and basic linear algebra."""
