"""Flight business logic: transformations from flight DataFrames to result DataFrames."""
