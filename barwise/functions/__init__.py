"""Column functions: typing of quote leaves and bar times, document parsing and encoding."""
