"""Domain-agnostic DataFrame operators that Spark does not provide, parameterised by column name."""
