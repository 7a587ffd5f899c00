"""DataFrame -> DataFrame operators.  Each works on batch and streaming input
unless its docstring says otherwise; none collects data to the driver."""
