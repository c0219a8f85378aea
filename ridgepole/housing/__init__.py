"""Housing domain definitions: schema, cleaning and feature rules, and probe designs."""
