"""Generic DataFrame operators, parameterised by table and column names and independent of the film schema."""
