"""Domain-agnostic operators for distributed statistics, ordering, encoding and modelling."""
